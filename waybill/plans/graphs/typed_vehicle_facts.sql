WITH facts AS (
    SELECT DISTINCT s, p, o, trim(s, ' ') AS subject, trim(o, ' ') AS reading
    FROM triple WHERE p IN ('axleCount', 'registeredOn')
)
SELECT s, p, o, vehicle_id, plate_no,
       CASE WHEN p = 'axleCount' AND regexp_full_match(reading, '[0-9]+') THEN try_cast(reading AS INTEGER) END
           AS axle_count,
       CASE WHEN p = 'registeredOn' AND reading NOT LIKE '0000%'
             AND regexp_full_match(reading, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(reading AS TIMESTAMP) END AS registered_on
FROM facts LEFT JOIN vehicles ON regexp_full_match(subject, '[0-9]+') AND try_cast(subject AS BIGINT) = vehicle_id
