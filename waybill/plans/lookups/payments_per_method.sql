SELECT method, count(*) AS payment_count, count(amount) AS with_amount FROM payments GROUP BY ALL
