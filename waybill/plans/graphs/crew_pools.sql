WITH RECURSIVE crews AS (
    SELECT DISTINCT vehicle_id, driver_id
    FROM shipments SEMI JOIN vehicles USING (vehicle_id) SEMI JOIN drivers USING (driver_id)
    WHERE status = 'Delivered'
),
lowest (vehicle_id, pool_id) USING KEY (vehicle_id) AS (
    SELECT DISTINCT vehicle_id, vehicle_id FROM crews
    UNION ALL
    SELECT vehicle_id, min(offer)
    FROM (SELECT driver_id, min(pool_id) AS offer FROM lowest JOIN crews USING (vehicle_id) GROUP BY driver_id)
    JOIN crews USING (driver_id)
    JOIN recurring.lowest AS held USING (vehicle_id)
    WHERE offer < held.pool_id
    GROUP BY vehicle_id
),
members (member_type, member_id, pool_id) AS (
    SELECT 'vehicle', vehicle_id, pool_id FROM lowest
    UNION
    SELECT 'driver', driver_id, pool_id FROM lowest JOIN crews USING (vehicle_id)
)
SELECT *, count(*) FILTER (member_type = 'vehicle') OVER pool AS pool_vehicles,
       count(*) FILTER (member_type = 'driver') OVER pool AS pool_drivers
FROM members
WINDOW pool AS (PARTITION BY pool_id)
