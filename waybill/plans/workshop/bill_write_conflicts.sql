WITH used AS (
  SELECT DISTINCT change_id, txn_id, op, changed_at, maintenance_id FROM maintenance_changes WHERE op IN ('update', 'delete')
)
SELECT own.change_id, own.txn_id, own.maintenance_id,
       max(other.change_id) AS blocker_change_id,
       arg_max(other.txn_id, other.change_id) AS blocker_txn_id,
       count(DISTINCT other.txn_id) AS transactions_ahead,
       bool_or(other.changed_at >= own.changed_at) AS overtaken,
       bool_or(other.op = 'delete') AS after_delete
FROM used own JOIN used other
  ON other.maintenance_id = own.maintenance_id AND other.txn_id <> own.txn_id AND other.change_id < own.change_id
GROUP BY ALL
