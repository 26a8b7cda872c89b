WITH totals AS (
    SELECT vehicle_id, coalesce(sum(cost), 0)::DECIMAL(20, 2) AS total_cost,
           (SELECT arg_min(threshold, rule_key) FROM business_limits WHERE active = 'Y') AS threshold
    FROM vehicles LEFT JOIN maintenance USING (vehicle_id)
    GROUP BY vehicle_id
)
SELECT *, if(total_cost > threshold, 1, 0) AS alert_flag FROM totals
