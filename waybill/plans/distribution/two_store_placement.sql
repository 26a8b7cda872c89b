WITH figures (store, table_name, row_count, remainders) AS (
              SELECT 'operations', 'vehicles', count(*), sum(vehicle_id % 97) FROM vehicles
    UNION ALL SELECT 'operations', 'drivers', count(*), sum(driver_id % 97) FROM drivers
    UNION ALL SELECT 'operations', 'routes', count(*), sum(route_id % 97) FROM routes
    UNION ALL SELECT 'operations', 'shipments', count(*), sum(shipment_id % 97) FROM shipments
    UNION ALL SELECT 'support', 'maintenance', count(*), sum(maintenance_id % 97) FROM maintenance
    UNION ALL SELECT 'support', 'payments', count(*), sum(payment_id % 97) FROM payments
)
SELECT store, table_name, row_count, coalesce(remainders, 0)::BIGINT AS key_checksum FROM figures
