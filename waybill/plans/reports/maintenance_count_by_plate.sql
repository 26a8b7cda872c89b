SELECT plate_no, count(*) AS maintenance_count
FROM maintenance JOIN vehicles USING (vehicle_id)
GROUP BY plate_no
ORDER BY maintenance_count DESC, plate_no NULLS LAST
