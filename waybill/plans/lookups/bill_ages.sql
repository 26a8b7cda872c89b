SELECT maintenance_id, (DATE '2025-11-01' - maintenance_date::DATE)::INTEGER AS age_days,
       TIMESTAMP '2025-11-01' AS as_of
FROM maintenance
