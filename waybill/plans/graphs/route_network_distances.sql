WITH RECURSIVE usable AS (
    FROM routes WHERE start_location IS NOT NULL AND end_location IS NOT NULL AND distance_km > 0
),
hub AS (SELECT start_location FROM usable GROUP BY start_location ORDER BY count(*) DESC, start_location LIMIT 1),
best (location, journey) USING KEY (location) AS (
    SELECT start_location, {'km': 0::DECIMAL(20, 2), 'legs': 0} FROM hub
    UNION ALL
    SELECT end_location, offer
    FROM (
        SELECT end_location, min({'km': (journey.km + distance_km)::DECIMAL(20, 2), 'legs': journey.legs + 1}) AS offer
        FROM best JOIN usable ON start_location = location
        GROUP BY end_location
    )
    LEFT JOIN recurring.best AS held ON held.location = end_location
    WHERE held.journey IS NULL OR offer < held.journey
)
SELECT location, journey.km AS distance_km, journey.legs AS legs FROM best
