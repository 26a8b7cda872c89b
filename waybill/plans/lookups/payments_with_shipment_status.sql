SELECT payment_id, shipment_id, amount, status FROM payments JOIN shipments USING (shipment_id)
