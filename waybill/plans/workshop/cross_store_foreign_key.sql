SELECT DISTINCT change_id, vehicle_id,
       coalesce('The operations store has no vehicle ' || vehicle_id, 'The bill names no vehicle') AS message
FROM maintenance_changes ANTI JOIN vehicles USING (vehicle_id)
WHERE op = 'insert'
