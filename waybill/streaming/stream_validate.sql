SELECT DISTINCT change_id, vehicle_id,
       CASE WHEN vehicle_id IS NULL OR maintenance_date IS NULL OR cost IS NULL THEN 'null_value'
            WHEN cost < 0 THEN 'negative_cost'
            WHEN cost > 99999999.99 THEN 'overflow'
            WHEN vehicle_id NOT IN (SELECT vehicle_id FROM vehicles) THEN 'unknown_vehicle'
            ELSE 'ok' END AS verdict
FROM maintenance_changes
WHERE op = 'insert'
