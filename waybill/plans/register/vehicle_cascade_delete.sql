WITH counted AS (
    SELECT vehicle_id,
           vehicle_id IN (SELECT vehicle_id FROM vehicles) AS is_stored,
           (SELECT count(*) FROM shipments s WHERE s.vehicle_id = asked.vehicle_id) AS trips,
           (SELECT count(*) FROM maintenance m WHERE m.vehicle_id = asked.vehicle_id) AS bills
    FROM (SELECT DISTINCT vehicle_id FROM vehicle_changes WHERE op = 'delete') asked
)
SELECT vehicle_id,
       CASE WHEN NOT is_stored THEN 'not_found' WHEN trips > 0 THEN 'restricted' ELSE 'deleted' END AS outcome,
       if(outcome = 'restricted', trips, 0) AS blocking_shipments,
       if(outcome = 'deleted', bills, 0) AS maintenance_deleted
FROM counted
