WITH priced AS (
    SELECT maintenance.*, if(status = 'Under Maintenance', round(cost * 1.1, 2), cost) AS new_cost
    FROM maintenance LEFT JOIN vehicles USING (vehicle_id)
)
SELECT maintenance_id, vehicle_id, maintenance_date,
       if(max(abs(new_cost)) OVER () > 99999999.99, cost, new_cost)::DECIMAL(10, 2) AS cost, description
FROM priced
