-- Forms every pair of a bill and a shipment, which the job itself avoids.
WITH pairs AS (
    SELECT vehicle_id, model, type, cost, amount
    FROM vehicles
    LEFT JOIN maintenance USING (vehicle_id)
    LEFT JOIN (SELECT vehicle_id, amount FROM shipments LEFT JOIN payments USING (shipment_id)) USING (vehicle_id)
)
SELECT vehicle_id, model, type,
       coalesce(sum(cost), 0)::DECIMAL(38, 2) AS total_maintenance_cost,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_income,
       (total_income - coalesce(sum(DISTINCT cost), 0))::DECIMAL(38, 2) AS net_balance
FROM pairs
GROUP BY vehicle_id, model, type
