SELECT * FROM vehicles
ORDER BY vehicle_id
LIMIT 5
