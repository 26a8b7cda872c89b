-- Walks through each vehicle's bills one at a time.
WITH RECURSIVE bills AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY change_id) AS place,
           (SELECT arg_min(threshold, rule_key) FROM business_limits WHERE active = 'Y') AS threshold
    FROM (
        SELECT DISTINCT change_id, vehicle_id, cost
        FROM maintenance_changes SEMI JOIN vehicles USING (vehicle_id)
        WHERE op = 'insert' AND maintenance_date IS NOT NULL AND cost BETWEEN 0 AND 99999999.99
    )
),
walk AS (
    SELECT bills.*, coalesce(opening, 0)::DECIMAL(20, 2) AS total_before
    FROM bills LEFT JOIN (SELECT vehicle_id, sum(cost) AS opening FROM maintenance GROUP BY ALL) USING (vehicle_id)
    WHERE place = 1
    UNION ALL
    SELECT bills.*, (total_before + if(total_before + walk.cost > walk.threshold, 0, walk.cost))::DECIMAL(20, 2)
    FROM walk JOIN bills ON bills.vehicle_id = walk.vehicle_id AND bills.place = walk.place + 1
)
SELECT change_id, vehicle_id, cost::DECIMAL(10, 2) AS cost, total_before,
       coalesce(total_before + cost <= threshold, true) AS accepted
FROM walk
