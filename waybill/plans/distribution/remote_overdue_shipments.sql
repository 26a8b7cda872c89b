SELECT shipment_id, vehicle_id, status, start_date + INTERVAL 2 DAY AS due_at,
       (DATE '2025-11-01' - due_at::DATE)::INTEGER AS days_overdue
FROM shipments
WHERE status IN ('Pending', 'In Transit') AND end_date IS NULL AND due_at < TIMESTAMP '2025-11-01'
