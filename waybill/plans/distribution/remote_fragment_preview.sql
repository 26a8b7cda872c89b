SELECT * FROM shipments WHERE status IN ('In Transit', 'Delivered')
ORDER BY shipment_id
LIMIT 5
