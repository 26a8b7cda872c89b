WITH owned(table_name, id, owner_id) AS (
  SELECT 'vehicles', vehicle_id, vehicle_id FROM vehicles
  UNION ALL SELECT 'shipments', shipment_id, vehicle_id FROM shipments
  UNION ALL SELECT 'maintenance', maintenance_id, vehicle_id FROM maintenance
  UNION ALL SELECT 'payments', payment_id, vehicle_id FROM payments LEFT JOIN shipments USING (shipment_id)
)
SELECT table_name,
       coalesce((owner_id % 2 + 2) % 2, 0)::INTEGER AS from_shard,
       coalesce((owner_id % 3 + 3) % 3, 0)::INTEGER AS to_shard,
       count(*) AS row_count,
       sum(id % 97)::BIGINT AS key_checksum
FROM owned
GROUP BY ALL
