-- Trips that silver holds several times after merging all batches, and the rows beyond the first.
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
), merged AS (
  SELECT * FROM refined_trips
  UNION ALL
  SELECT r.* EXCLUDE (source) FROM refined r
  WHERE NOT EXISTS (SELECT 1 FROM refined_trips s WHERE r.color = s.color AND r.pickup_date = s.pickup_date AND r.pickup_time = s.pickup_time
    AND r.dropoff_time = s.dropoff_time)
    AND NOT EXISTS (SELECT 1 FROM refined e WHERE r.color = e.color AND r.pickup_date = e.pickup_date AND r.pickup_time = e.pickup_time
    AND r.dropoff_time = e.dropoff_time
    AND e.source < r.source)
)
SELECT *, count(*) - 1 AS removed_rows FROM merged GROUP BY ALL HAVING count(*) > 1
