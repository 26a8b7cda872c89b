WITH RECURSIVE log AS (SELECT DISTINCT * FROM maintenance_changes),
corrections AS (
    SELECT maintenance_id, cost_delta, row_number() OVER (PARTITION BY maintenance_id ORDER BY change_id) AS turn
    FROM log WHERE op = 'update'
),
costs(maintenance_id, vehicle_id, turn, cost) AS (
    SELECT maintenance_id, vehicle_id, 0::BIGINT, cost::DECIMAL(20, 2)
    FROM maintenance ANTI JOIN (SELECT maintenance_id FROM log WHERE op = 'delete') USING (maintenance_id)
    UNION ALL
    SELECT b.maintenance_id, vehicle_id, c.turn, if(cost + cost_delta BETWEEN 0 AND 99999999.99, cost + cost_delta, cost)
    FROM costs b JOIN corrections c ON c.maintenance_id = b.maintenance_id AND c.turn = b.turn + 1
),
entries(vehicle_id, was, now) AS (
    SELECT vehicle_id, cost, NULL FROM maintenance
    UNION ALL
    SELECT vehicle_id, NULL, arg_max(cost, turn) FROM costs GROUP BY maintenance_id, vehicle_id
    UNION ALL
    SELECT vehicle_id, NULL, cost FROM log
    WHERE op = 'insert' AND maintenance_date IS NOT NULL AND cost BETWEEN 0 AND 99999999.99
)
SELECT vehicle_id,
       coalesce(sum(now), 0)::DECIMAL(20, 2) AS total_maintenance_cost,
       (coalesce(sum(now), 0) - coalesce(sum(was), 0))::DECIMAL(20, 2) AS delta
FROM vehicles LEFT JOIN entries USING (vehicle_id)
GROUP BY vehicle_id
