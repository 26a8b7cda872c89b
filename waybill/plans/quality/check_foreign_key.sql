WITH orphans (table_name, column_name, row_id, missing_id) AS (
    SELECT 'shipments', 'vehicle_id', shipment_id, vehicle_id FROM shipments ANTI JOIN vehicles USING (vehicle_id)
    UNION ALL
    SELECT 'shipments', 'driver_id', shipment_id, driver_id FROM shipments ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'shipments', 'route_id', shipment_id, route_id FROM shipments ANTI JOIN routes USING (route_id)
    UNION ALL
    SELECT 'maintenance', 'vehicle_id', maintenance_id, vehicle_id
    FROM maintenance ANTI JOIN vehicles USING (vehicle_id)
    UNION ALL
    SELECT 'payments', 'shipment_id', payment_id, shipment_id FROM payments ANTI JOIN shipments USING (shipment_id)
)
SELECT * FROM orphans WHERE missing_id IS NOT NULL
