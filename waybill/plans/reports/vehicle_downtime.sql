SELECT vehicle_id, count(service_day) AS downtime_count
FROM (SELECT DISTINCT vehicle_id, maintenance_date::DATE AS service_day FROM maintenance)
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
