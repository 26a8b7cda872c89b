SELECT vehicle_id, plate_no, shipment_id, payment_id, amount
FROM vehicles LEFT JOIN shipments USING (vehicle_id) LEFT JOIN payments USING (shipment_id)
