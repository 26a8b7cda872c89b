SELECT shipment_id, start_date, start_date + INTERVAL 48 HOUR AS due_at FROM shipments
