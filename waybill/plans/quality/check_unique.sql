WITH held (table_name, column_name, row_id, shared_value) AS (
    SELECT 'vehicles', 'plate_no', vehicle_id, plate_no FROM vehicles
    UNION ALL SELECT 'drivers', 'license_no', driver_id, license_no FROM drivers
    UNION ALL SELECT 'payments', 'shipment_id', payment_id, shipment_id::VARCHAR FROM payments
)
SELECT *, count(shared_value) OVER (PARTITION BY table_name, shared_value) AS holders
FROM held
QUALIFY holders > 1
