SELECT payment_date::DATE AS payment_day, vehicles.type AS vehicle_type,
       count(*) AS payment_count, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM payments JOIN shipments USING (shipment_id) JOIN vehicles USING (vehicle_id)
WHERE amount IS NOT NULL AND payment_date IS NOT NULL
GROUP BY ALL
