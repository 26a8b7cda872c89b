SELECT driver_id, full_name, count(*) AS total_completed_shipments
FROM shipments JOIN drivers USING (driver_id)
WHERE status = 'Delivered'
GROUP BY ALL
ORDER BY total_completed_shipments DESC, driver_id
LIMIT 1
