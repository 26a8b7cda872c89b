SELECT route_id, count(shipment_id) AS delivered, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue,
       CASE WHEN delivered > 0 AND distance_km > 0 THEN revenue::DOUBLE / (delivered * distance_km)::DOUBLE END
           AS revenue_per_km,
       median((epoch_us(end_date) - epoch_us(start_date)) / 3.6e9) FILTER (end_date > start_date) AS median_hours
FROM routes
LEFT JOIN (SELECT * FROM shipments WHERE status = 'Delivered') USING (route_id)
LEFT JOIN (SELECT shipment_id, sum(amount) AS paid FROM payments GROUP BY shipment_id) USING (shipment_id)
GROUP BY route_id, distance_km
