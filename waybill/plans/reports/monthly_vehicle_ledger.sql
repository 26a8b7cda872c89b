WITH entries AS (
    SELECT vehicle_id, payment_date AS dated, amount AS income, 0 AS cost
    FROM payments JOIN shipments USING (shipment_id)
    UNION ALL
    SELECT vehicle_id, maintenance_date, 0, cost FROM maintenance
),
months AS (
    SELECT vehicle_id, date_trunc('month', dated)::DATE AS month_start,
           sum(income)::DECIMAL(20, 2) AS income, sum(cost)::DECIMAL(20, 2) AS maintenance_cost
    FROM entries SEMI JOIN vehicles USING (vehicle_id)
    WHERE dated IS NOT NULL AND entries.income IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(income - maintenance_cost) OVER (PARTITION BY vehicle_id ORDER BY month_start))::DECIMAL(20, 2)
              AS running_balance
FROM months
