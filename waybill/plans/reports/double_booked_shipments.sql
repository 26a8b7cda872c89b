-- Compares every two trips of a resource, which the job itself avoids.
WITH trips AS (SELECT * FROM shipments WHERE status IN ('In Transit', 'Delivered') AND end_date > start_date),
uses AS (
    SELECT shipment_id, 'vehicle' AS resource, vehicle_id AS resource_id, start_date, end_date FROM trips
    UNION ALL
    SELECT shipment_id, 'driver', driver_id, start_date, end_date FROM trips
)
SELECT a.shipment_id, resource, resource_id, count(*) AS overlapping_trips
FROM uses a JOIN uses b USING (resource, resource_id)
WHERE a.shipment_id <> b.shipment_id AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY ALL
