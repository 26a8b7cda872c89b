WITH RECURSIVE log AS (SELECT DISTINCT * FROM maintenance_changes),
added AS (
    SELECT (SELECT coalesce(max(maintenance_id), 0) FROM maintenance) + row_number() OVER (ORDER BY change_id) AS bill,
           vehicle_id, cost, change_id
    FROM log SEMI JOIN vehicles USING (vehicle_id)
    WHERE op = 'insert' AND maintenance_date IS NOT NULL AND cost BETWEEN 0 AND 99999999.99
),
bills AS (FROM added UNION ALL SELECT maintenance_id, vehicle_id, cost, NULL FROM maintenance),
edits AS (
    SELECT bill, log.change_id, op, cost_delta, row_number() OVER (PARTITION BY bill ORDER BY log.change_id) AS turn
    FROM log JOIN bills ON bill = maintenance_id AND coalesce(bills.change_id < log.change_id, true)
    WHERE op IN ('update', 'delete')
),
-- Each bill's edits in turn. The effect of one that does nothing is null.
steps(bill, vehicle_id, turn, change_id, op, effect, cost) AS (
    SELECT bill, vehicle_id, 0::BIGINT, change_id, 'insert', cost::DECIMAL(20, 2), cost::DECIMAL(20, 2) FROM bills
    UNION ALL
    SELECT s.bill, vehicle_id, e.turn, e.change_id, e.op,
           CASE WHEN e.op = 'delete' THEN -coalesce(cost, 0)
                WHEN cost + cost_delta BETWEEN 0 AND 99999999.99 THEN cost_delta END AS moved,
           cost + coalesce(moved, 0)
    FROM steps s JOIN edits e ON e.bill = s.bill AND e.turn = s.turn + 1
    WHERE s.op <> 'delete'
),
opening AS (
    SELECT vehicle_id, coalesce(sum(cost), 0) AS total FROM vehicles LEFT JOIN maintenance USING (vehicle_id) GROUP BY ALL
)
SELECT change_id, op, bill AS maintenance_id, vehicle_id,
       (total + sum(effect) OVER so_far - effect)::DECIMAL(38, 2) AS bef_total,
       (total + sum(effect) OVER so_far)::DECIMAL(38, 2) AS aft_total
FROM steps LEFT JOIN opening USING (vehicle_id)
WHERE change_id IS NOT NULL AND effect IS NOT NULL
WINDOW so_far AS (PARTITION BY vehicle_id ORDER BY change_id)
