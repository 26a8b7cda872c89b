SELECT change_id, b.shipment_id, min(payment_id) AS payment_id, count(payment_id) = 0 AS in_doubt
FROM shipment_changes b
LEFT JOIN payments p ON p.shipment_id = b.shipment_id AND payment_date::DATE - changed_at::DATE IN (0, 1)
WHERE op = 'insert' AND b.shipment_id IS NOT NULL
GROUP BY change_id, b.shipment_id
