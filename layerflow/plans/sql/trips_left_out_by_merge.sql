-- Refined trips that come after a trip with equal color and times, and whether that first batch holds an equal row.
WITH bronze AS (
SELECT file_name AS source, 'yellow' AS color, VendorID, tpep_pickup_datetime AS pep_pickup_datetime,
       tpep_dropoff_datetime AS pep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
       DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount, payment_type,
       CAST(NULL AS INTEGER) AS trip_type, congestion_surcharge
FROM yellow_trips
UNION ALL
SELECT 'green_trips', 'green' AS color, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
       congestion_surcharge
FROM green_trips
), timed AS (
  SELECT source, color, CASE WHEN regexp_matches(trim(pep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(pep_pickup_datetime) AS TIMESTAMP) END AS pickup_time,
         CASE WHEN regexp_matches(trim(pep_dropoff_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(pep_dropoff_datetime) AS TIMESTAMP) END AS dropoff_time,
         PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount, total_amount
  FROM bronze
), refined AS (
  SELECT t.source, t.color, CAST(t.pickup_time AS DATE) AS pickup_date, t.pickup_time, t.dropoff_time,
         t.PULocationID AS pickup_zone_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone_name,
         t.DOLocationID AS dropoff_zone_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone_name,
         t.passenger_count, t.trip_distance,
         round((epoch(date_trunc('second', t.dropoff_time)) - epoch(date_trunc('second', t.pickup_time))) / 60.0) AS trip_minutes,
         t.tip_amount, t.total_amount
  FROM timed t
  JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  WHERE t.pickup_time > TIMESTAMP '2018-12-31 23:59:59' AND t.pickup_time < TIMESTAMP '2021-01-01 00:00:00'
), arrived AS (
  SELECT '' AS source, * FROM refined_trips
  UNION ALL
  SELECT * FROM refined
), firsts AS (
  SELECT color, pickup_date, pickup_time, dropoff_time, min(source) AS source
  FROM arrived WHERE dropoff_time IS NOT NULL GROUP BY ALL
)
SELECT r.*, EXISTS (
  SELECT 1 FROM arrived a
  WHERE a.source = f.source AND r.color = a.color AND r.pickup_date = a.pickup_date AND r.pickup_time = a.pickup_time
    AND r.dropoff_time = a.dropoff_time
    AND a.pickup_zone_id = r.pickup_zone_id AND a.dropoff_zone_id = r.dropoff_zone_id
    AND a.pickup_borough IS NOT DISTINCT FROM r.pickup_borough AND a.pickup_zone_name IS NOT DISTINCT FROM r.pickup_zone_name
    AND a.dropoff_borough IS NOT DISTINCT FROM r.dropoff_borough AND a.dropoff_zone_name IS NOT DISTINCT FROM r.dropoff_zone_name
    AND a.passenger_count IS NOT DISTINCT FROM r.passenger_count AND a.trip_distance IS NOT DISTINCT FROM r.trip_distance
    AND a.trip_minutes IS NOT DISTINCT FROM r.trip_minutes AND a.tip_amount IS NOT DISTINCT FROM r.tip_amount
    AND a.total_amount IS NOT DISTINCT FROM r.total_amount) AS same_trip
FROM refined r JOIN firsts f ON r.color = f.color AND r.pickup_date = f.pickup_date AND r.pickup_time = f.pickup_time
    AND r.dropoff_time = f.dropoff_time
WHERE f.source < r.source
