SELECT maintenance_date::DATE AS service_day, count(*) AS bills FROM maintenance GROUP BY ALL
