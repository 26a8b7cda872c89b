WITH texts (table_name, column_name, row_id, cell, max_length) AS (
              SELECT 'vehicles', 'model', vehicle_id, model, 100 FROM vehicles
    UNION ALL SELECT 'vehicles', 'plate_no', vehicle_id, plate_no, 20 FROM vehicles
    UNION ALL SELECT 'vehicles', 'type', vehicle_id, type, 50 FROM vehicles
    UNION ALL SELECT 'vehicles', 'status', vehicle_id, status, 20 FROM vehicles
    UNION ALL SELECT 'drivers', 'full_name', driver_id, full_name, 100 FROM drivers
    UNION ALL SELECT 'drivers', 'license_no', driver_id, license_no, 50 FROM drivers
    UNION ALL SELECT 'drivers', 'contact', driver_id, contact, 50 FROM drivers
    UNION ALL SELECT 'routes', 'start_location', route_id, start_location, 100 FROM routes
    UNION ALL SELECT 'routes', 'end_location', route_id, end_location, 100 FROM routes
    UNION ALL SELECT 'routes', 'type', route_id, type, 50 FROM routes
    UNION ALL SELECT 'shipments', 'status', shipment_id, status, 20 FROM shipments
    UNION ALL SELECT 'payments', 'method', payment_id, method, 50 FROM payments
)
SELECT table_name, column_name, row_id, 'too_long' AS rule FROM texts WHERE length(rtrim(cell, ' ')) > max_length
UNION
SELECT 'maintenance_changes', 'cost', change_id, 'overflow' FROM maintenance_changes WHERE abs(cost) > 99999999.99
UNION
SELECT 'shipment_changes', 'payment.amount', change_id, 'overflow'
FROM shipment_changes WHERE abs(payment.amount) > 99999999.99
