WITH paid AS (
    SELECT date_trunc('month', payment_date)::DATE AS month_start, vehicles.type AS vehicle_type, method, amount
    FROM payments JOIN shipments USING (shipment_id) JOIN vehicles USING (vehicle_id)
    WHERE amount IS NOT NULL
)
SELECT (3 - grouping(month_start) - grouping(vehicle_type) - grouping(method))::INTEGER AS detail,
       month_start, vehicle_type, method, count(*) AS payment_count, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM paid
GROUP BY ROLLUP (month_start, vehicle_type, method)
HAVING count(*) > 0
