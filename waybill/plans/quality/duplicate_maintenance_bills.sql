SELECT maintenance_id, min(maintenance_id) OVER same_bill AS original_id, vehicle_id, cost
FROM maintenance
WHERE vehicle_id IS NOT NULL AND maintenance_date IS NOT NULL AND cost IS NOT NULL
WINDOW same_bill AS (
    PARTITION BY vehicle_id, maintenance_date::DATE, cost,
        translate(trim(coalesce(description, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
QUALIFY maintenance_id <> original_id
