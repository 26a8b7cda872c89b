SELECT date_trunc('month', maintenance_date)::DATE AS month_start, coalesce(sum(cost), 0)::DECIMAL(20, 2) AS spent
FROM maintenance
GROUP BY ALL
