WITH summed AS (
    SELECT vehicle_id, maintenance_id, maintenance_date, cost,
           (sum(cost) OVER (PARTITION BY vehicle_id ORDER BY maintenance_id))::DECIMAL(20, 2) AS total_after,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY maintenance_id DESC) - 1 AS bills_after
    FROM maintenance SEMI JOIN vehicles USING (vehicle_id)
)
SELECT * EXCLUDE (cost)
FROM summed
WHERE cost IS NOT NULL AND total_after > (SELECT arg_min(threshold, rule_key) FROM business_limits WHERE active = 'Y')
QUALIFY maintenance_id = min(maintenance_id) OVER (PARTITION BY vehicle_id)
