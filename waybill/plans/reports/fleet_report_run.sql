WITH receipts AS (SELECT vehicle_id, amount FROM shipments JOIN payments USING (shipment_id)),
figures AS (
    SELECT 'revenue' AS report, type AS row_key, coalesce(sum(amount), 0) AS figure
    FROM receipts JOIN vehicles USING (vehicle_id) GROUP BY type
    UNION ALL
    SELECT 'downtime', vehicle_id::VARCHAR, count(DISTINCT maintenance_date::DATE)
    FROM maintenance WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
    UNION ALL
    (SELECT 'top_driver', driver_id::VARCHAR, count(*)
     FROM shipments JOIN drivers USING (driver_id) WHERE status = 'Delivered'
     GROUP BY driver_id ORDER BY count(*) DESC, driver_id LIMIT 1)
    UNION ALL
    SELECT 'net_balance', vehicle_id::VARCHAR, coalesce(sum(amount), 0) - coalesce(sum(DISTINCT cost), 0)
    FROM vehicles LEFT JOIN maintenance USING (vehicle_id) LEFT JOIN receipts USING (vehicle_id) GROUP BY vehicle_id
)
SELECT report, row_key, figure::DECIMAL(38, 2) AS value FROM figures
