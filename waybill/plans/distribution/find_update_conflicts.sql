WITH last_updates AS (
    SELECT DISTINCT ON (shipment_id, node) * FROM shipment_changes
    WHERE op = 'update'
    ORDER BY shipment_id, node, change_id DESC
)
SELECT shipment_id, o.change_id AS operations_change_id, o.status AS operations_status,
       s.change_id AS support_change_id, s.status AS support_status, o.status IS DISTINCT FROM s.status AS differs
FROM last_updates o JOIN last_updates s USING (shipment_id)
WHERE o.node = 'operations' AND s.node = 'support'
