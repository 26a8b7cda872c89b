WITH routable AS (
  SELECT DISTINCT * FROM shipment_changes
  WHERE status IN ('Pending', 'Cancelled', 'Canceled', 'In Transit', 'Delivered')
), booked AS (
  SELECT (SELECT coalesce(max(shipment_id), 0) FROM shipments) + row_number() OVER (ORDER BY change_id) AS shipment_id,
         vehicle_id, driver_id, route_id,
         changed_at::DATE::TIMESTAMP AS start_date, changed_at::DATE + INTERVAL 2 DAY AS end_date, status
  FROM routable r
  WHERE op = 'insert' AND r.shipment_id IS NULL
    AND vehicle_id IN (SELECT vehicle_id FROM vehicles)
    AND driver_id IN (SELECT driver_id FROM drivers)
    AND route_id IN (SELECT route_id FROM routes)
    AND payment.amount BETWEEN 0 AND 99999999.99 AND payment.method IN ('Cash', 'Bank', 'Mobile Money')
), updated AS (
  SELECT shipment_id, arg_max(status, change_id) AS new_status FROM routable WHERE op = 'update' GROUP BY shipment_id
), deleted AS (
  SELECT shipment_id FROM shipment_changes ANTI JOIN payments USING (shipment_id) WHERE op = 'delete'
), resulting AS (
  SELECT shipment_id, vehicle_id, driver_id, route_id, start_date, end_date, coalesce(new_status, status) AS status
  FROM shipments LEFT JOIN updated USING (shipment_id) ANTI JOIN deleted USING (shipment_id)
  UNION ALL
  SELECT * FROM booked
)
SELECT CASE WHEN status IN ('Pending', 'Cancelled', 'Canceled') THEN 'A'
            WHEN status IN ('In Transit', 'Delivered') THEN 'B'
            ELSE 'unmatched' END AS fragment,
       *
FROM resulting
