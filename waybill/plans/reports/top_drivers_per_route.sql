SELECT route_id, (row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, driver_id))::INTEGER AS place,
       driver_id, full_name, count(*) AS total_completed_shipments
FROM shipments JOIN drivers USING (driver_id) JOIN routes USING (route_id)
WHERE status = 'Delivered'
GROUP BY route_id, driver_id, full_name
QUALIFY place <= 3
