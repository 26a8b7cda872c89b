WITH serviced AS (
    SELECT vehicle_id FROM maintenance_changes
    WHERE op = 'insert' AND maintenance_date IS NOT NULL AND cost BETWEEN 0 AND 99999999.99
)
SELECT * REPLACE (if(vehicle_id IN (FROM serviced), 'Under Maintenance', status) AS status) FROM vehicles
