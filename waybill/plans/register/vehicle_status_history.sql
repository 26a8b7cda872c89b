WITH turns AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM vehicle_changes WHERE op IN ('insert', 'update', 'delete'))
    WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY changed_at, change_id)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER in_time = 'delete'
         OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT change_id, vehicle_id, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY vehicle_id ORDER BY changed_at, change_id) AS valid_to
FROM turns
QUALIFY op <> 'delete'
