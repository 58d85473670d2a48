-- Columns of the three lookup files with their inferred types and the files' row counts.
SELECT 'payment_types' AS table_name, 'payment_type' AS column_name, 1 AS position, 'int' AS data_type, (SELECT count(*) FROM payment_types) AS row_count
UNION ALL SELECT 'payment_types', 'payment_desc', 2, 'string', (SELECT count(*) FROM payment_types)
UNION ALL SELECT 'rate_codes', 'RatecodeID', 1, 'int', (SELECT count(*) FROM rate_codes)
UNION ALL SELECT 'rate_codes', 'rate_desc', 2, 'string', (SELECT count(*) FROM rate_codes)
UNION ALL SELECT 'taxi_zones', 'LocationID', 1, 'int', (SELECT count(*) FROM taxi_zones)
UNION ALL SELECT 'taxi_zones', 'Borough', 2, 'string', (SELECT count(*) FROM taxi_zones)
UNION ALL SELECT 'taxi_zones', 'Zone', 3, 'string', (SELECT count(*) FROM taxi_zones)
UNION ALL SELECT 'taxi_zones', 'service_zone', 4, 'string', (SELECT count(*) FROM taxi_zones)
