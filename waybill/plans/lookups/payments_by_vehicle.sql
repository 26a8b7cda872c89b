SELECT payment_id, shipment_id, vehicle_id, type AS vehicle_type, amount
FROM payments JOIN shipments USING (shipment_id) JOIN vehicles USING (vehicle_id)
