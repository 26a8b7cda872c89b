WITH homes (status, fragment) AS (
    VALUES ('Pending', 'A'), ('Cancelled', 'A'), ('Canceled', 'A'), ('In Transit', 'B'), ('Delivered', 'B')
),
updates AS (
    SELECT shipment_id, arg_max(status, change_id) AS new_status, arg_max(fragment, change_id) AS to_fragment
    FROM shipment_changes JOIN homes USING (status)
    WHERE op = 'update'
    GROUP BY shipment_id
)
SELECT shipment_id, coalesce(fragment, 'unmatched') AS from_fragment, to_fragment, status AS old_status, new_status
FROM shipments JOIN updates USING (shipment_id) LEFT JOIN homes USING (status)
WHERE from_fragment <> to_fragment
