WITH placed AS (
    SELECT shipment_id, unnest(CASE WHEN status IN ('Pending', 'Cancelled', 'Canceled') THEN ['A', 'ALL']
                                    WHEN status IN ('In Transit', 'Delivered') THEN ['B', 'ALL']
                                    ELSE ['unmatched'] END) AS fragment
    FROM shipments
)
SELECT fragment, count(shipment_id) AS row_count, coalesce(sum(shipment_id % 97), 0)::BIGINT AS checksum
FROM (VALUES ('A'), ('B'), ('unmatched'), ('ALL')) AS parts (fragment) LEFT JOIN placed USING (fragment)
GROUP BY fragment
