SELECT date_trunc('month', payment_date)::DATE AS month_start,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS takings,
       coalesce(sum(amount) FILTER (method = 'Cash'), 0)::DECIMAL(20, 2) AS cash
FROM payments
GROUP BY ALL
