SELECT * FROM shipments WHERE start_date IS NOT NULL AND end_date IS NULL
