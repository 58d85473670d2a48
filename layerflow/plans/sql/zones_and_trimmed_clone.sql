-- The zone table and its clone without borough 'Riverside'.
SELECT 'taxi_zones' AS table_name, * FROM taxi_zones
UNION ALL
SELECT 'zones2', * FROM taxi_zones WHERE NOT coalesce(Borough = 'Riverside', false)
