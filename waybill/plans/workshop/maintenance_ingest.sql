WITH inserts AS (
    SELECT DISTINCT change_id, vehicle_id, cost,
           coalesce(maintenance_date IS NOT NULL AND cost BETWEEN 0 AND 99999999.99, false) AS is_valid
    FROM maintenance_changes
    WHERE op = 'insert'
),
judged AS (
    SELECT vehicle_id, status, cost, is_valid, coalesce(spent, 0) AS opening,
           coalesce(
               opening + sum(cost) OVER (PARTITION BY vehicle_id, is_valid ORDER BY change_id) - cost
                   > (SELECT arg_min(threshold, rule_key) FROM business_limits WHERE active = 'Y'),
               false
           ) AS is_over
    FROM vehicles
    LEFT JOIN (SELECT vehicle_id, sum(cost) AS spent FROM maintenance GROUP BY ALL) USING (vehicle_id)
    LEFT JOIN inserts USING (vehicle_id)
)
SELECT vehicle_id,
       if(bool_or(is_valid AND NOT is_over), 'Under Maintenance', judged.status) AS status,
       (opening + coalesce(sum(cost) FILTER (is_valid AND NOT is_over), 0))::DECIMAL(20, 2) AS total_maintenance_cost,
       count(*) FILTER (is_valid AND NOT is_over) AS accepted,
       count(*) FILTER (is_valid AND is_over) AS refused,
       count(*) FILTER (NOT is_valid) AS invalid
FROM judged
GROUP BY vehicle_id, judged.status, opening
