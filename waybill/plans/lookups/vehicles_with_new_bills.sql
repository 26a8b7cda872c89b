SELECT * FROM vehicles WHERE vehicle_id IN (SELECT vehicle_id FROM maintenance_changes WHERE op = 'insert')
