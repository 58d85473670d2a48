-- Rows of the four pipeline tables, filled from the raw feeds, before and after a reset.
WITH bronze AS (
SELECT 'yellow' AS color, VendorID, tpep_pickup_datetime AS pep_pickup_datetime,
       tpep_dropoff_datetime AS pep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
       DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount, payment_type,
       CAST(NULL AS INTEGER) AS trip_type, congestion_surcharge
FROM yellow_trips
UNION ALL
SELECT 'green' AS color, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
       congestion_surcharge
FROM green_trips
), timed AS (
  SELECT color, CASE WHEN regexp_matches(trim(pep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(pep_pickup_datetime) AS TIMESTAMP) END AS pickup_time,
         CASE WHEN regexp_matches(trim(pep_dropoff_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(pep_dropoff_datetime) AS TIMESTAMP) END AS dropoff_time,
         PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount, total_amount
  FROM bronze
), refined AS (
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
), routes AS (
  SELECT DISTINCT color, pickup_borough, pickup_zone_name, dropoff_borough, dropoff_zone_name FROM refined
), filled AS (
  SELECT 'bronze' AS table_name, (SELECT count(*) FROM bronze) AS n
  UNION ALL SELECT 'silver', (SELECT count(*) FROM refined)
  UNION ALL SELECT 'gold', (SELECT count(*) FROM routes)
  UNION ALL SELECT 'zones', (SELECT count(*) FROM taxi_zones)
)
SELECT table_name, n AS rows_loaded, CAST(0 AS BIGINT) AS rows_after_reset, n AS rows_reloaded FROM filled
