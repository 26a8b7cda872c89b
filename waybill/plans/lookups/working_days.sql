SELECT driver_id, count(DISTINCT start_date::DATE) AS working_days FROM shipments GROUP BY ALL
