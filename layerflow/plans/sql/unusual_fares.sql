-- Trips priced over three times, or below a third of, the median price per mile of their route.
WITH priced AS (
  SELECT *, total_amount / trip_distance AS price_per_mile FROM refined_trips
  WHERE trip_distance > 0 AND isfinite(trip_distance) AND isfinite(total_amount)
), usual AS (
  SELECT color, pickup_borough, dropoff_borough, median(price_per_mile) AS usual_price FROM priced GROUP BY ALL
)
SELECT p.color, p.pickup_time, p.dropoff_time, p.pickup_zone_id, p.pickup_borough, p.dropoff_zone_id, p.dropoff_borough,
       p.trip_distance, p.total_amount, p.price_per_mile, u.usual_price
FROM priced p JOIN usual u ON p.color = u.color AND p.pickup_borough IS NOT DISTINCT FROM u.pickup_borough
  AND p.dropoff_borough IS NOT DISTINCT FROM u.dropoff_borough
WHERE u.usual_price > 0 AND (p.price_per_mile > 3 * u.usual_price OR p.price_per_mile < u.usual_price / 3)
