SELECT vehicles.type AS vehicle_type, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_revenue
FROM vehicles
JOIN shipments USING (vehicle_id)
JOIN payments USING (shipment_id)
GROUP BY vehicle_type
ORDER BY vehicle_type DESC NULLS FIRST
