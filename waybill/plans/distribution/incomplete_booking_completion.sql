WITH owed AS (
    SELECT DISTINCT ON (shipment_id) *
    FROM shipment_changes SEMI JOIN shipments USING (shipment_id) ANTI JOIN payments USING (shipment_id)
    WHERE op = 'insert' AND payment.amount BETWEEN 0 AND 99999999.99
      AND payment.method IN ('Cash', 'Bank', 'Mobile Money')
    ORDER BY shipment_id, change_id
)
SELECT row_number() OVER (ORDER BY change_id) + (SELECT coalesce(max(payment_id), 0) FROM payments) AS payment_id,
       shipment_id, payment.amount::DECIMAL(10, 2) AS amount, payment.method AS method,
       changed_at::DATE::TIMESTAMP AS payment_date
FROM owed
