WITH updates AS (
    SELECT shipment_id, arg_max(status, change_id) AS new_status
    FROM shipment_changes
    WHERE op = 'update' AND status IN ('Pending', 'In Transit', 'Delivered', 'Cancelled')
    GROUP BY shipment_id
)
SELECT shipments.* REPLACE (coalesce(new_status, status) AS status) FROM shipments LEFT JOIN updates USING (shipment_id)
