SELECT vehicle_id::VARCHAR AS key_col, coalesce(sum(cost), 0)::DECIMAL(38, 2) AS bef_total,
       NULL::DECIMAL(38, 2) AS aft_total, TIMESTAMP '2025-11-01' AS changed_at
FROM vehicles LEFT JOIN maintenance USING (vehicle_id)
GROUP BY vehicle_id
