WITH marked AS (
    SELECT *, coalesce(start_date > max(end_date) OVER earlier, true) AS opens
    FROM shipments
    WHERE status IN ('In Transit', 'Delivered') AND end_date > start_date
    WINDOW earlier AS (
        PARTITION BY vehicle_id ORDER BY start_date, shipment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY vehicle_id ORDER BY start_date, shipment_id) AS period FROM marked
),
periods AS (
    SELECT vehicle_id, count(*) AS trips, epoch_us(min(start_date)) AS opened, epoch_us(max(end_date)) AS closed,
           opened - lag(closed) OVER (PARTITION BY vehicle_id ORDER BY period) AS idle
    FROM numbered
    GROUP BY vehicle_id, period
)
SELECT vehicle_id, coalesce(sum(trips), 0)::BIGINT AS trips, count(opened) AS busy_periods,
       coalesce(sum(closed - opened), 0) / 3.6e9 AS busy_hours, max(idle) / 3.6e9 AS longest_idle_hours
FROM vehicles LEFT JOIN periods USING (vehicle_id)
GROUP BY vehicle_id
