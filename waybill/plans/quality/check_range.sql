SELECT 'vehicles' AS table_name, 'capacity' AS column_name, vehicle_id AS row_id, capacity::DECIMAL(20, 2) AS bad_value
FROM vehicles WHERE capacity <= 0
UNION ALL
SELECT 'drivers', 'experience_years', driver_id, experience_years FROM drivers WHERE experience_years < 0
UNION ALL
SELECT 'routes', 'distance_km', route_id, distance_km FROM routes WHERE distance_km <= 0
UNION ALL
SELECT 'maintenance', 'cost', maintenance_id, cost FROM maintenance WHERE cost < 0
UNION ALL
SELECT 'payments', 'amount', payment_id, amount FROM payments WHERE amount < 0
