SELECT maintenance_id, cost, round(cost * 1.1, 2)::DECIMAL(20, 2) AS raised_cost,
       (raised_cost - cost)::DECIMAL(20, 2) AS extra
FROM maintenance
