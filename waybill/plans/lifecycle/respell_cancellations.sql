SELECT * REPLACE (if(status = 'Canceled', 'Cancelled', status) AS status) FROM shipments
