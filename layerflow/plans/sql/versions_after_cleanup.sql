-- Silver after each of three deletes and its route totals, of which the newest two versions stay.
WITH versions AS (
  SELECT 0 AS version, * FROM refined_trips
  UNION ALL
  SELECT 1, * FROM refined_trips WHERE pickup_borough IS DISTINCT FROM 'Unknown'
  UNION ALL
  SELECT 2, * FROM refined_trips WHERE pickup_borough IS DISTINCT FROM 'Unknown' AND dropoff_time IS NOT NULL
  UNION ALL
  SELECT 3, * FROM refined_trips
  WHERE pickup_borough IS DISTINCT FROM 'Unknown' AND dropoff_time IS NOT NULL AND coalesce(trip_minutes, 0) >= 0
), counted AS (
  SELECT 'silver' AS table_name, version, count(*) AS row_count FROM versions GROUP BY version
  UNION ALL
  SELECT 'gold', version, count(*) FROM (
    SELECT DISTINCT version, color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name FROM versions
  ) GROUP BY version
)
SELECT table_name, version, row_count, version >= 2 AS kept FROM counted
