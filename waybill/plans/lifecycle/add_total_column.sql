SELECT *, 0::DECIMAL(20, 2) AS total_maintenance_cost FROM vehicles
