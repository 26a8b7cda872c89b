SELECT shipment_id, if(end_date > start_date + INTERVAL 48 HOUR, 1, 0) AS late_flag
FROM shipments
WHERE status = 'Delivered'
