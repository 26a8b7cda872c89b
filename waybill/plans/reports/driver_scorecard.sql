SELECT driver_id, full_name,
       count(shipment_id) AS total_shipments,
       count(*) FILTER (status = 'Delivered') AS delivered,
       count(*) FILTER (status IN ('Cancelled', 'Canceled')) AS cancelled,
       coalesce(sum(distance_km) FILTER (status = 'Delivered' AND distance_km > 0), 0)::DECIMAL(20, 2) AS delivered_km,
       coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue,
       rank() OVER (ORDER BY delivered DESC) AS delivered_rank
FROM drivers
LEFT JOIN shipments USING (driver_id)
LEFT JOIN routes USING (route_id)
LEFT JOIN (SELECT shipment_id, sum(amount) AS paid FROM payments GROUP BY shipment_id) USING (shipment_id)
GROUP BY driver_id, full_name
