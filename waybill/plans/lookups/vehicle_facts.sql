SELECT vehicle_id, plate_no, p AS predicate, o AS reading
FROM triple JOIN vehicles ON regexp_full_match(s, ' *[0-9]+ *') AND try_cast(s AS BIGINT) = vehicle_id
