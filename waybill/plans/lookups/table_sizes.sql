SELECT 'vehicles' AS table_name, count(*) AS row_count FROM vehicles
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'maintenance', count(*) FROM maintenance
UNION ALL SELECT 'payments', count(*) FROM payments
