WITH totals AS (
    SELECT coalesce(sum(cost), 0) AS total FROM vehicles LEFT JOIN maintenance USING (vehicle_id) GROUP BY vehicle_id
)
SELECT rule_key, threshold,
       rule_key IS NOT DISTINCT FROM (SELECT min(rule_key) FROM business_limits WHERE active = 'Y') AS in_force,
       count(total) AS vehicles_over,
       coalesce(sum(total - threshold), 0)::DECIMAL(38, 2) AS total_excess
FROM business_limits LEFT JOIN totals ON total > threshold
GROUP BY rule_key, threshold
