WITH winners AS (
    SELECT DISTINCT ON (vehicle_id) * FROM vehicle_changes
    WHERE op IN ('insert', 'update', 'delete')
    ORDER BY vehicle_id, changed_at DESC, change_id DESC
)
SELECT * FROM vehicles ANTI JOIN winners USING (vehicle_id)
UNION ALL
SELECT vehicle_id, model, plate_no, type, status, capacity FROM winners WHERE op <> 'delete'
