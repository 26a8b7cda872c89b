WITH bills AS (
    SELECT DISTINCT change_id, vehicle_id, cost
    FROM maintenance_changes SEMI JOIN vehicles USING (vehicle_id)
    WHERE op = 'insert' AND maintenance_date IS NOT NULL AND cost BETWEEN 0 AND 99999999.99
),
summed AS (
    SELECT bills.*, coalesce(opening, 0) + sum(cost) OVER (PARTITION BY vehicle_id ORDER BY change_id) - cost AS total
    FROM bills LEFT JOIN (SELECT vehicle_id, sum(cost) AS opening FROM maintenance GROUP BY ALL) USING (vehicle_id)
),
judged AS (
    SELECT *, coalesce(total <= (SELECT arg_min(threshold, rule_key) FROM business_limits WHERE active = 'Y'), true)
                  AS accepted
    FROM summed
)
SELECT change_id, vehicle_id, cost::DECIMAL(10, 2) AS cost,
       if(accepted, total, min(total) OVER (PARTITION BY vehicle_id, accepted))::DECIMAL(20, 2) AS total_before,
       accepted
FROM judged
