SELECT * FROM payments
ORDER BY amount DESC NULLS LAST, payment_id
LIMIT 10
