WITH per_vehicle AS (
    SELECT model,
           (SELECT sum(cost) FROM maintenance m WHERE m.vehicle_id = v.vehicle_id) AS cost,
           (SELECT count(DISTINCT maintenance_date::DATE) FROM maintenance m WHERE m.vehicle_id = v.vehicle_id) AS days,
           (SELECT sum(distance_km) FROM shipments s JOIN routes USING (route_id)
            WHERE s.vehicle_id = v.vehicle_id AND s.status = 'Delivered' AND distance_km > 0) AS km
    FROM vehicles v
)
SELECT model, count(*) AS vehicle_count,
       coalesce(sum(cost), 0)::DECIMAL(20, 2) AS total_maintenance_cost,
       sum(days)::BIGINT AS downtime_days,
       coalesce(sum(km), 0)::DECIMAL(20, 2) AS delivered_km,
       coalesce(sum(cost), 0)::DOUBLE / sum(km)::DOUBLE AS cost_per_km
FROM per_vehicle
GROUP BY model
