WITH listed AS (
  SELECT DISTINCT vehicle_id FROM vehicle_changes WHERE op = 'update' AND status = 'Under Maintenance'
), bills AS (
  SELECT vehicle_id, maintenance_id, cost, round(cost * 1.1, 2) AS new_cost FROM maintenance WHERE cost IS NOT NULL
), steps AS (
  SELECT *, sum(cost) OVER (PARTITION BY vehicle_id) - (new_cost - cost)
            + sum(new_cost - cost) OVER (PARTITION BY vehicle_id ORDER BY maintenance_id) AS total_before
  FROM bills
), judged AS (
  SELECT vehicle_id, coalesce(sum(cost), 0) AS old_total, coalesce(sum(new_cost), 0) AS new_total,
         bool_or(abs(new_cost) > 99999999.99
                 OR total_before > (SELECT arg_min(threshold, rule_key) FROM business_limits WHERE active = 'Y')) AS refused
  FROM vehicles LEFT JOIN steps USING (vehicle_id) GROUP BY vehicle_id
)
SELECT vehicle_id,
       CASE WHEN old_total IS NULL THEN 'not_found' WHEN refused THEN 'refused' ELSE 'repriced' END AS outcome,
       old_total::DECIMAL(38, 2) AS bef_total,
       (CASE WHEN refused THEN old_total ELSE new_total END)::DECIMAL(38, 2) AS aft_total
FROM listed LEFT JOIN judged USING (vehicle_id)
