SELECT vehicle_id, status AS old_status, 'Under Maintenance' AS new_status
FROM vehicles
SEMI JOIN (
    FROM maintenance_changes WHERE op = 'insert' AND maintenance_date IS NOT NULL AND cost BETWEEN 0 AND 99999999.99
) USING (vehicle_id)
