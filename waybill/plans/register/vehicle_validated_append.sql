WITH inserts AS (SELECT DISTINCT * FROM vehicle_changes WHERE op = 'insert'),
checked AS (
    SELECT change_id, txn_id, vehicle_id, concat_ws(',',
        if(model IS NULL OR plate_no IS NULL OR type IS NULL OR status IS NULL OR capacity IS NULL, 'not_null', NULL),
        if(status NOT IN ('Active', 'In Transit', 'Under Maintenance', 'Retired'), 'domain', NULL),
        if(capacity <= 0, 'range', NULL),
        if(length(rtrim(model, ' ')) > 100 OR length(rtrim(type, ' ')) > 50
           OR length(rtrim(plate_no, ' ')) > 20 OR length(rtrim(status, ' ')) > 20, 'length', NULL),
        if(vehicle_id IN (SELECT vehicle_id FROM vehicles) OR count(*) OVER (PARTITION BY vehicle_id) > 1,
           'primary_key', NULL),
        if(plate_no IN (SELECT plate_no FROM vehicles) OR count(plate_no) OVER (PARTITION BY plate_no) > 1,
           'unique', NULL)
    ) AS broken_rules
    FROM inserts
)
SELECT *, CASE WHEN broken_rules <> '' THEN 'rejected'
               WHEN max(broken_rules) OVER (PARTITION BY txn_id) <> '' THEN 'rolled_back'
               ELSE 'appended' END AS outcome
FROM checked
