WITH RECURSIVE under (vehicle_id, node_id) AS (
    SELECT vehicle_id, vehicle_id FROM vehicles
    UNION
    SELECT vehicle_id, parent_id FROM under JOIN hier ON child_id = node_id
),
spent AS (SELECT vehicle_id, sum(cost) AS cost FROM maintenance GROUP BY ALL),
earned AS (SELECT vehicle_id, sum(amount) AS income FROM shipments JOIN payments USING (shipment_id) GROUP BY ALL)
SELECT node_id, count(*) AS vehicle_count,
       coalesce(sum(cost), 0)::DECIMAL(20, 2) AS total_maintenance_cost,
       coalesce(sum(income), 0)::DECIMAL(20, 2) AS total_income,
       (total_income - total_maintenance_cost)::DECIMAL(20, 2) AS net_balance
FROM under LEFT JOIN spent USING (vehicle_id) LEFT JOIN earned USING (vehicle_id)
WHERE node_id <> vehicle_id
GROUP BY node_id
