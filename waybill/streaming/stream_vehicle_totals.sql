SELECT vehicle_id, count(*) AS bills, coalesce(sum(cost), 0)::DECIMAL(20, 2) AS total_maintenance_cost
FROM maintenance
WHERE vehicle_id IS NOT NULL
GROUP BY ALL
