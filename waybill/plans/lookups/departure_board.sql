SELECT * FROM shipments
ORDER BY start_date NULLS LAST, shipment_id
