WITH visits AS (
    SELECT *, lag(service_day) OVER (PARTITION BY vehicle_id ORDER BY service_day) AS previous_day
    FROM (SELECT DISTINCT vehicle_id, maintenance_date::DATE AS service_day FROM maintenance)
    WHERE vehicle_id IS NOT NULL AND service_day IS NOT NULL
)
SELECT v.vehicle_id, service_day, (service_day - previous_day)::INTEGER AS days_since_previous,
       count(shipment_id) AS deliveries,
       coalesce(sum(distance_km) FILTER (distance_km > 0), 0)::DECIMAL(20, 2) AS delivered_km
FROM visits v
LEFT JOIN shipments s
       ON s.vehicle_id = v.vehicle_id AND s.status = 'Delivered'
      AND end_date::DATE < service_day AND (previous_day IS NULL OR end_date::DATE >= previous_day)
LEFT JOIN routes USING (route_id)
GROUP BY ALL
