SELECT type, status, count(*) AS vehicle_count, sum(capacity)::BIGINT AS total_capacity FROM vehicles GROUP BY ALL
