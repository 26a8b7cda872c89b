WITH cells AS (
    SELECT 'vehicles' AS table_name, column_name, vehicle_id AS row_id, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (model, plate_no, type, status, capacity))
    UNION ALL
    SELECT 'drivers', column_name, driver_id, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM drivers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (full_name, license_no, experience_years))
    UNION ALL
    SELECT 'routes', column_name, route_id, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM routes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (start_location, end_location, distance_km, type))
    UNION ALL
    SELECT 'shipments', column_name, shipment_id, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shipments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (vehicle_id, driver_id, route_id, status))
    UNION ALL
    SELECT 'maintenance', column_name, maintenance_id, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM maintenance)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (vehicle_id, maintenance_date, cost))
    UNION ALL
    SELECT 'payments', column_name, payment_id, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (shipment_id, amount, method, payment_date))
)
SELECT table_name, column_name, row_id::BIGINT AS row_id FROM cells WHERE cell IS NULL
