-- Route totals of silver after deleting pickups in borough 'Unknown'.
SELECT color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name, CAST(sum(passenger_count) AS BIGINT) AS total_passengers, sum(trip_distance) AS total_distance, sum(trip_minutes) AS total_minutes, sum(total_amount) AS total_amount
FROM refined_trips
WHERE NOT coalesce(pickup_borough = 'Unknown', false)
GROUP BY ALL
