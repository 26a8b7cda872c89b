SELECT shipment_id, status, node, changed_at, change_id
FROM shipment_changes
WHERE op = 'update' AND shipment_id IS NOT NULL AND status IN ('Pending', 'In Transit', 'Delivered', 'Cancelled')
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, change_id DESC) = 1
