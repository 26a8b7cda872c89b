-- DuckDB averages decimals as doubles, so the mean is rounded here in whole millionths.
WITH sums AS (
    SELECT type AS route_type, (sum(distance_km) * 1000000)::HUGEINT AS millionths, count(distance_km) AS measured
    FROM routes
    GROUP BY type
)
SELECT route_type,
       (((2 * millionths + sign(millionths) * measured) // (2 * measured))::DECIMAL(18, 0) * 0.000001)::DECIMAL(14, 6)
           AS avg_distance_km
FROM sums
