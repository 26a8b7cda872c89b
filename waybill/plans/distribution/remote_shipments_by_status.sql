SELECT status, count(*) AS shipment_count
FROM shipments SEMI JOIN vehicles USING (vehicle_id)
WHERE status IN ('In Transit', 'Delivered')
GROUP BY ALL
