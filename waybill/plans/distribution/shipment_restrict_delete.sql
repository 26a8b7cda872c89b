WITH counted AS (
    SELECT shipment_id,
           shipment_id IN (SELECT shipment_id FROM shipments) AS is_stored,
           (SELECT count(*) FROM payments p WHERE p.shipment_id = asked.shipment_id) AS paid
    FROM (SELECT DISTINCT shipment_id FROM shipment_changes WHERE op = 'delete' AND shipment_id IS NOT NULL) asked
)
SELECT shipment_id,
       CASE WHEN NOT is_stored THEN 'not_found' WHEN paid > 0 THEN 'restricted' ELSE 'deleted' END AS outcome,
       if(outcome = 'restricted', paid, 0) AS blocking_payments
FROM counted
