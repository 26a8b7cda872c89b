SELECT vehicles.*, coalesce(spent, 0)::DECIMAL(20, 2) AS total_maintenance_cost
FROM vehicles LEFT JOIN (SELECT vehicle_id, sum(cost) AS spent FROM maintenance GROUP BY ALL) USING (vehicle_id)
