SELECT shipment_id, min(changed_at) AS booked_at,
       'local_tx_' || shipment_id AS local_gid, 'remote_tx_' || shipment_id AS remote_gid
FROM shipment_changes SEMI JOIN shipments USING (shipment_id) ANTI JOIN payments USING (shipment_id)
WHERE op = 'insert'
GROUP BY shipment_id
ORDER BY booked_at DESC, shipment_id
