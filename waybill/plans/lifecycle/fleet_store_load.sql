WITH good_vehicles AS (
    SELECT min(vehicle_id) AS id FROM vehicles
    WHERE length(rtrim(model, ' ')) <= 100 AND length(rtrim(plate_no, ' ')) <= 20 AND length(rtrim(type, ' ')) <= 50
      AND status IN ('Active', 'In Transit', 'Under Maintenance', 'Retired') AND capacity > 0
    GROUP BY plate_no
),
good_drivers AS (
    SELECT min(driver_id) AS id FROM drivers
    WHERE length(rtrim(full_name, ' ')) <= 100 AND length(rtrim(license_no, ' ')) <= 50
      AND length(rtrim(coalesce(contact, ''), ' ')) <= 50 AND experience_years >= 0
    GROUP BY license_no
),
good_routes AS (
    SELECT route_id AS id FROM routes
    WHERE length(rtrim(start_location, ' ')) <= 100 AND length(rtrim(end_location, ' ')) <= 100
      AND distance_km > 0 AND type IN ('Urban', 'Rural', 'Long-Haul')
),
good_shipments AS (
    SELECT shipment_id AS id FROM shipments
    WHERE vehicle_id IN (FROM good_vehicles) AND driver_id IN (FROM good_drivers) AND route_id IN (FROM good_routes)
      AND status IN ('Pending', 'In Transit', 'Delivered', 'Cancelled')
),
good_maintenance AS (
    SELECT maintenance_id AS id FROM maintenance
    WHERE vehicle_id IN (FROM good_vehicles) AND maintenance_date IS NOT NULL AND cost >= 0
),
good_payments AS (
    SELECT min(payment_id) AS id FROM payments
    WHERE shipment_id IN (FROM good_shipments) AND amount >= 0 AND method IN ('Cash', 'Bank', 'Mobile Money')
      AND payment_date IS NOT NULL
    GROUP BY shipment_id
),
figures (table_name, rows_read, rows_loaded, remainders) AS (
              SELECT 'vehicles', (SELECT count(*) FROM vehicles), count(*), sum(id % 97) FROM good_vehicles
    UNION ALL SELECT 'drivers', (SELECT count(*) FROM drivers), count(*), sum(id % 97) FROM good_drivers
    UNION ALL SELECT 'routes', (SELECT count(*) FROM routes), count(*), sum(id % 97) FROM good_routes
    UNION ALL SELECT 'shipments', (SELECT count(*) FROM shipments), count(*), sum(id % 97) FROM good_shipments
    UNION ALL SELECT 'maintenance', (SELECT count(*) FROM maintenance), count(*), sum(id % 97) FROM good_maintenance
    UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), count(*), sum(id % 97) FROM good_payments
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_rejected,
       coalesce(remainders, 0)::BIGINT AS key_checksum
FROM figures
