WITH keys (table_name, key_1, key_2, key_3, has_null) AS (
    SELECT 'hier', parent_id::VARCHAR, child_id::VARCHAR, NULL::VARCHAR, parent_id IS NULL OR child_id IS NULL FROM hier
    UNION ALL SELECT 'triple', s, p, o, s IS NULL OR p IS NULL OR o IS NULL FROM triple
    UNION ALL SELECT 'vehicle_changes', change_id::VARCHAR, NULL, NULL, change_id IS NULL FROM vehicle_changes
    UNION ALL SELECT 'maintenance_changes', change_id::VARCHAR, NULL, NULL, change_id IS NULL FROM maintenance_changes
    UNION ALL SELECT 'shipment_changes', change_id::VARCHAR, NULL, NULL, change_id IS NULL FROM shipment_changes
)
SELECT table_name, key_1, key_2, key_3, if(has_null, 'null_key', 'duplicate_key') AS rule, count(*) AS row_count
FROM keys
GROUP BY table_name, key_1, key_2, key_3, has_null
HAVING has_null OR count(*) > 1
