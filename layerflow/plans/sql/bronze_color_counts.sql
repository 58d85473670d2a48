-- Bronze rows per feed color.
SELECT 'yellow' AS color, count(*) AS count FROM yellow_trips
UNION ALL
SELECT 'green', count(*) FROM green_trips
