WITH shards(shard) AS (VALUES (0), (1)),
names(table_name) AS (VALUES ('vehicles'), ('drivers'), ('routes'), ('shipments'), ('maintenance'), ('payments')),
owned(table_name, id, owner_id) AS (
  SELECT 'vehicles', vehicle_id, vehicle_id FROM vehicles
  UNION ALL SELECT 'shipments', shipment_id, vehicle_id FROM shipments
  UNION ALL SELECT 'maintenance', maintenance_id, vehicle_id FROM maintenance
  UNION ALL SELECT 'payments', payment_id, vehicle_id FROM payments LEFT JOIN shipments USING (shipment_id)
  UNION ALL SELECT 'drivers', driver_id, shard FROM drivers, shards
  UNION ALL SELECT 'routes', route_id, shard FROM routes, shards
)
SELECT shard, names.table_name, count(id) AS row_count, coalesce(sum(id % 97), 0)::BIGINT AS key_checksum
FROM shards CROSS JOIN names
LEFT JOIN owned ON owned.table_name = names.table_name AND abs(coalesce(owner_id, 0) % 2) = shard
GROUP BY ALL
