SELECT status, count(*) AS total_shipments
FROM shipments
WHERE status IN ('Pending', 'Cancelled', 'Canceled', 'In Transit', 'Delivered')
GROUP BY ALL
ORDER BY ALL
