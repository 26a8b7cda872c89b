SELECT *
FROM shipments
ANTI JOIN (FROM shipment_changes ANTI JOIN payments USING (shipment_id) WHERE op = 'insert') USING (shipment_id)
