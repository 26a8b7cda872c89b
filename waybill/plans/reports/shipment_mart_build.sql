WITH states AS (
    SELECT DISTINCT ON (vehicle_id, changed_at) * FROM vehicle_changes
    WHERE op IN ('insert', 'update', 'delete')
    ORDER BY vehicle_id, changed_at, change_id DESC
),
paid AS (SELECT shipment_id, count(*) AS payments, sum(amount) AS amount FROM payments GROUP BY ALL)
SELECT s.*,
       CASE WHEN c.op IS NULL THEN v.plate_no WHEN c.op <> 'delete' THEN c.plate_no END AS plate_no,
       CASE WHEN c.op IS NULL THEN v.type WHEN c.op <> 'delete' THEN c.type END AS vehicle_type,
       CASE WHEN c.op IS NULL THEN v.status WHEN c.op <> 'delete' THEN c.status END AS vehicle_status,
       d.full_name AS driver_name, r.type AS route_type, r.distance_km,
       coalesce(p.payments, 0) AS payment_count, coalesce(p.amount, 0)::DECIMAL(20, 2) AS paid_amount
FROM shipments s
ASOF LEFT JOIN states c ON c.vehicle_id = s.vehicle_id AND c.changed_at <= s.start_date
LEFT JOIN vehicles v ON v.vehicle_id = s.vehicle_id
LEFT JOIN drivers d ON d.driver_id = s.driver_id
LEFT JOIN routes r ON r.route_id = s.route_id
LEFT JOIN paid p ON p.shipment_id = s.shipment_id
