WITH valid AS (
    SELECT DISTINCT change_id, vehicle_id, driver_id, route_id, status, payment.amount, payment.method,
           changed_at::DATE::TIMESTAMP AS booked_on
    FROM shipment_changes
    SEMI JOIN vehicles USING (vehicle_id) SEMI JOIN drivers USING (driver_id) SEMI JOIN routes USING (route_id)
    WHERE op = 'insert' AND shipment_id IS NULL
      AND status IN ('Pending', 'In Transit', 'Delivered', 'Cancelled')
      AND payment.amount BETWEEN 0 AND 99999999.99 AND payment.method IN ('Cash', 'Bank', 'Mobile Money')
)
SELECT change_id,
       row_number() OVER arrival + (SELECT coalesce(max(shipment_id), 0) FROM shipments) AS shipment_id,
       row_number() OVER arrival + (SELECT coalesce(max(payment_id), 0) FROM payments) AS payment_id,
       vehicle_id, driver_id, route_id, booked_on AS start_date, booked_on + INTERVAL 2 DAY AS end_date,
       status, amount::DECIMAL(10, 2) AS amount, method, booked_on AS payment_date
FROM valid
WINDOW arrival AS (ORDER BY change_id)
