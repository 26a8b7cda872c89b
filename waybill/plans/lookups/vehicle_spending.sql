SELECT vehicle_id, sum(cost)::DECIMAL(20, 2) AS spent
FROM vehicles LEFT JOIN maintenance USING (vehicle_id)
GROUP BY ALL
