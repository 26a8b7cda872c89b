SELECT vehicle_id, plate_no AS plate, type AS vehicle_type, 'due' AS inspection, NULL::TIMESTAMP AS inspected_at
FROM vehicles
