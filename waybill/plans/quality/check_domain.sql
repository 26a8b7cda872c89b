SELECT 'vehicles' AS table_name, 'status' AS column_name, vehicle_id AS row_id, status AS bad_value
FROM vehicles WHERE status NOT IN ('Active', 'In Transit', 'Under Maintenance', 'Retired')
UNION ALL
SELECT 'routes', 'type', route_id, type FROM routes WHERE type NOT IN ('Urban', 'Rural', 'Long-Haul')
UNION ALL
SELECT 'shipments', 'status', shipment_id, status
FROM shipments WHERE status NOT IN ('Pending', 'In Transit', 'Delivered', 'Cancelled')
UNION ALL
SELECT 'payments', 'method', payment_id, method FROM payments WHERE method NOT IN ('Cash', 'Bank', 'Mobile Money')
