SELECT shipment_id, vehicle_id, route_id,
       (DATE '2025-11-01' - end_date::DATE)::INTEGER AS days_outstanding,
       CASE WHEN days_outstanding > 90 THEN 'over 90'
            WHEN days_outstanding > 60 THEN '61-90'
            WHEN days_outstanding > 30 THEN '31-60'
            WHEN days_outstanding IS NOT NULL THEN 'current'
            ELSE 'undated' END AS age_band
FROM shipments ANTI JOIN payments USING (shipment_id)
WHERE status = 'Delivered'
