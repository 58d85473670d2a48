-- Silver after an insert-only merge of refined green trips on color and trip times.
WITH timed AS (
  SELECT 'green' AS color, CASE WHEN regexp_matches(trim(lpep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(lpep_pickup_datetime) AS TIMESTAMP) END AS pickup_time,
         CASE WHEN regexp_matches(trim(lpep_dropoff_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(lpep_dropoff_datetime) AS TIMESTAMP) END AS dropoff_time,
         PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount, total_amount
  FROM green_trips
), batch AS (
  SELECT t.color, CAST(t.pickup_time AS DATE) AS pickup_date, t.pickup_time, t.dropoff_time,
         t.PULocationID AS pickup_zone_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone_name,
         t.DOLocationID AS dropoff_zone_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone_name,
         t.passenger_count, t.trip_distance,
         round((epoch(date_trunc('second', t.dropoff_time)) - epoch(date_trunc('second', t.pickup_time))) / 60.0) AS trip_minutes,
         t.tip_amount, t.total_amount
  FROM timed t
  JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  WHERE t.pickup_time > TIMESTAMP '2018-12-31 23:59:59' AND t.pickup_time < TIMESTAMP '2021-01-01 00:00:00'
)
SELECT * FROM refined_trips
UNION ALL
SELECT b.* FROM batch b
WHERE NOT EXISTS (
  SELECT 1 FROM refined_trips r
  WHERE r.color = b.color AND r.pickup_date = b.pickup_date AND r.pickup_time = b.pickup_time
    AND r.dropoff_time = b.dropoff_time)
