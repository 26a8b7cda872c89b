SELECT vehicle_id, sum(cost * 100)::DOUBLE / (100 * count(*)) AS avg_cost
FROM maintenance
WHERE vehicle_id IS NOT NULL AND cost IS NOT NULL
GROUP BY vehicle_id
ORDER BY avg_cost DESC, vehicle_id
LIMIT 10
