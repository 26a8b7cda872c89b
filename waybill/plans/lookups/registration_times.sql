SELECT try_cast(s AS BIGINT) AS vehicle_id, vehicle_id::VARCHAR AS key_col,
       try_cast(trim(o, ' ') AS TIMESTAMP) AS registered_on
FROM triple
WHERE p = 'registeredOn' AND regexp_full_match(s, ' *[0-9]+ *')
  AND regexp_full_match(o, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
  AND vehicle_id IS NOT NULL AND registered_on >= TIMESTAMP '0001-01-01'
