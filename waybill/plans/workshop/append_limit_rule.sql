SELECT * FROM business_limits
UNION ALL
SELECT 'LIMIT_001', 100000.00, 'Y' WHERE 'LIMIT_001' NOT IN (SELECT rule_key FROM business_limits)
