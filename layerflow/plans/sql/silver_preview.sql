-- The first 100 silver rows under a full-row ordering.
SELECT * FROM refined_trips
ORDER BY color NULLS FIRST, pickup_date NULLS FIRST, pickup_time NULLS FIRST, dropoff_time NULLS FIRST,
         pickup_zone_id NULLS FIRST, pickup_borough NULLS FIRST, pickup_zone_name NULLS FIRST,
         dropoff_zone_id NULLS FIRST, dropoff_borough NULLS FIRST, dropoff_zone_name NULLS FIRST,
         passenger_count NULLS FIRST, trip_distance NULLS FIRST, trip_minutes NULLS FIRST,
         tip_amount NULLS FIRST, total_amount NULLS FIRST
LIMIT 100
