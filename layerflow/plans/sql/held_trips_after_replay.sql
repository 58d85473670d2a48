-- Trips whose zones the lookup lacked; those with both zones listed after it grew are in silver.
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
), late (LocationID, Borough, Zone) AS (
  VALUES (264, 'Unknown', 'Unlisted'), (265, 'Unknown', 'Outside Area')
), grown AS (
  SELECT LocationID, Borough, Zone FROM taxi_zones
  UNION ALL
  SELECT * FROM late WHERE LocationID NOT IN (SELECT LocationID FROM taxi_zones)
), held AS (
  SELECT * FROM timed t
  WHERE t.pickup_time > TIMESTAMP '2018-12-31 23:59:59' AND t.pickup_time < TIMESTAMP '2021-01-01 00:00:00'
    AND NOT (EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = t.PULocationID)
         AND EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = t.DOLocationID))
), ends AS (
  SELECT t.*, EXISTS (SELECT 1 FROM grown z WHERE z.LocationID = t.PULocationID)
          AND EXISTS (SELECT 1 FROM grown z WHERE z.LocationID = t.DOLocationID) AS replayed
  FROM held t
)
SELECT t.color, CAST(t.pickup_time AS DATE) AS pickup_date, t.pickup_time, t.dropoff_time,
       t.PULocationID AS pickup_zone_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone_name,
       t.DOLocationID AS dropoff_zone_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone_name,
       t.passenger_count, t.trip_distance,
       round((epoch(date_trunc('second', t.dropoff_time)) - epoch(date_trunc('second', t.pickup_time))) / 60.0) AS trip_minutes,
       t.tip_amount, t.total_amount, t.replayed
FROM ends t
LEFT JOIN grown pz ON t.replayed AND t.PULocationID = pz.LocationID
LEFT JOIN grown dz ON t.replayed AND t.DOLocationID = dz.LocationID
