SELECT route_id, start_location || ' to ' || end_location || ' (' || distance_km || ' km)' AS label
FROM routes
WHERE label IS NOT NULL
