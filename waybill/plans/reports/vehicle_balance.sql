WITH spent AS (SELECT vehicle_id, sum(cost) AS cost FROM maintenance GROUP BY ALL),
earned AS (SELECT vehicle_id, sum(amount) AS income FROM shipments JOIN payments USING (shipment_id) GROUP BY ALL)
SELECT vehicle_id, model, type,
       coalesce(cost, 0)::DECIMAL(20, 2) AS total_maintenance_cost,
       coalesce(income, 0)::DECIMAL(20, 2) AS total_income,
       (total_income - total_maintenance_cost)::DECIMAL(20, 2) AS net_balance
FROM vehicles
LEFT JOIN spent USING (vehicle_id)
LEFT JOIN earned USING (vehicle_id)
