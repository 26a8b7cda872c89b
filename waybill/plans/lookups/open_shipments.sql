SELECT * FROM shipments WHERE status IN ('Pending', 'In Transit')
