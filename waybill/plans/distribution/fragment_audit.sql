WITH placed AS (
    SELECT shipment_id,
           CASE WHEN status IN ('Pending', 'Cancelled', 'Canceled') THEN 'A'
                WHEN status IN ('In Transit', 'Delivered') THEN 'B'
                ELSE 'unmatched' END AS fragment
    FROM shipments
)
SELECT fragment, count(shipment_id) AS row_count, count(DISTINCT shipment_id >> 8) AS id_ranges, 0::BIGINT AS faulty
FROM (VALUES ('A'), ('B'), ('unmatched')) AS fragments(fragment) LEFT JOIN placed USING (fragment)
GROUP BY fragment
