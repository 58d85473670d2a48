-- Warehouse summary rows joined with the totals of silver, route by route.
WITH silver AS (
  SELECT color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name, sum(passenger_count) AS passengers,
         sum(trip_distance) AS distance, sum(trip_minutes) AS minutes, sum(total_amount) AS amount
  FROM refined_trips GROUP BY ALL
), warehouse AS (
  SELECT color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name, count(*) AS n, sum(total_passengers) AS passengers,
         sum(total_distance) AS distance, sum(total_minutes) AS minutes, sum(total_amount) AS amount
  FROM warehouse_route_totals GROUP BY ALL
), routes AS (
  SELECT color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name FROM silver
  UNION
  SELECT color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name FROM warehouse
)
SELECT r.*, coalesce(w.n, 0) AS warehouse_rows, s.amount AS silver_amount, w.amount AS warehouse_amount,
       CASE WHEN w.n IS NULL THEN 'missing' WHEN s.color IS NULL THEN 'left_over' WHEN w.n > 1 THEN 'repeated'
            WHEN (abs(s.passengers - w.passengers) < 0.005 OR (s.passengers IS NULL AND w.passengers IS NULL))
             AND (abs(s.distance - w.distance) < 0.005 OR (s.distance IS NULL AND w.distance IS NULL))
             AND (abs(s.minutes - w.minutes) < 0.005 OR (s.minutes IS NULL AND w.minutes IS NULL))
             AND (abs(s.amount - w.amount) < 0.005 OR (s.amount IS NULL AND w.amount IS NULL)) THEN 'equal'
            ELSE 'different' END AS status
FROM routes r
LEFT JOIN silver s ON r.color = s.color AND r.pickup_borough IS NOT DISTINCT FROM s.pickup_borough
  AND r.pickup_zone_name IS NOT DISTINCT FROM s.pickup_zone_name AND r.dropoff_borough IS NOT DISTINCT FROM s.dropoff_borough
  AND r.dropoff_zone_name IS NOT DISTINCT FROM s.dropoff_zone_name
LEFT JOIN warehouse w ON r.color = w.color AND r.pickup_borough IS NOT DISTINCT FROM w.pickup_borough
  AND r.pickup_zone_name IS NOT DISTINCT FROM w.pickup_zone_name AND r.dropoff_borough IS NOT DISTINCT FROM w.dropoff_borough
  AND r.dropoff_zone_name IS NOT DISTINCT FROM w.dropoff_zone_name
