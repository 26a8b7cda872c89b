SELECT vehicle_id,
       coalesce(sum(cost) FILTER (cost > 0), 0)::DECIMAL(20, 2) AS charged,
       coalesce(sum(DISTINCT cost) FILTER (cost > 0), 0)::DECIMAL(20, 2) AS charged_once
FROM maintenance
GROUP BY ALL
