-- Warehouse summary after upserting the route totals of silver.
WITH src AS (
  SELECT color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name, CAST(sum(passenger_count) AS BIGINT) AS total_passengers, sum(trip_distance) AS total_distance, sum(trip_minutes) AS total_minutes, sum(total_amount) AS total_amount
  FROM refined_trips GROUP BY ALL
)
SELECT t.color, t.pickup_borough, t.pickup_zone_name, t.dropoff_borough, t.dropoff_zone_name,
       CASE WHEN s.color IS NULL THEN t.total_passengers ELSE s.total_passengers END AS total_passengers,
       CASE WHEN s.color IS NULL THEN t.total_distance ELSE s.total_distance END AS total_distance,
       CASE WHEN s.color IS NULL THEN t.total_minutes ELSE s.total_minutes END AS total_minutes,
       CASE WHEN s.color IS NULL THEN t.total_amount ELSE s.total_amount END AS total_amount
FROM warehouse_route_totals t
LEFT JOIN src s
  ON t.color = s.color AND t.pickup_borough = s.pickup_borough AND t.pickup_zone_name = s.pickup_zone_name
 AND t.dropoff_borough = s.dropoff_borough AND t.dropoff_zone_name = s.dropoff_zone_name
UNION ALL
SELECT s.* FROM src s
WHERE NOT EXISTS (
  SELECT 1 FROM warehouse_route_totals t
  WHERE t.color = s.color AND t.pickup_borough = s.pickup_borough AND t.pickup_zone_name = s.pickup_zone_name
    AND t.dropoff_borough = s.dropoff_borough AND t.dropoff_zone_name = s.dropoff_zone_name)
