SELECT shipment_id, vehicle_id, count(*) AS workshop_days, min(service_day) AS first_workshop_day
FROM shipments
JOIN (SELECT DISTINCT vehicle_id, maintenance_date::DATE AS service_day FROM maintenance) USING (vehicle_id)
WHERE status IN ('In Transit', 'Delivered') AND end_date > start_date
  AND service_day BETWEEN start_date::DATE AND end_date::DATE
GROUP BY ALL
