SELECT maintenance_id, plate_no, maintenance_date, cost FROM maintenance JOIN vehicles USING (vehicle_id)
