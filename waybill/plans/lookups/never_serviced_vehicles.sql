SELECT * FROM vehicles ANTI JOIN maintenance USING (vehicle_id)
