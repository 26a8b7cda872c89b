SELECT 'payment' AS kind, payment_date AS entered_at, amount FROM payments
UNION ALL
SELECT 'bill', maintenance_date, -cost FROM maintenance
