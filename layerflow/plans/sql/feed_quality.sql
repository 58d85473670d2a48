-- Per color: bronze rows, and the rows refining would drop or flag, and the silver rows it yields.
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
  SELECT color, CASE WHEN regexp_matches(trim(pep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(pep_pickup_datetime) AS TIMESTAMP) END AS p,
         CASE WHEN regexp_matches(trim(pep_dropoff_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(pep_dropoff_datetime) AS TIMESTAMP) END AS d,
         PULocationID, DOLocationID
  FROM bronze
), listed AS (
  SELECT LocationID, count(*) AS n FROM taxi_zones GROUP BY LocationID
), flagged AS (
  SELECT t.*, pu.n AS pu_n, dn.n AS do_n,
         (p > TIMESTAMP '2018-12-31 23:59:59' AND p < TIMESTAMP '2021-01-01 00:00:00') AS in_range,
         round((epoch(date_trunc('second', d)) - epoch(date_trunc('second', p))) / 60.0) AS minutes
  FROM timed t
  LEFT JOIN listed pu ON t.PULocationID = pu.LocationID
  LEFT JOIN listed dn ON t.DOLocationID = dn.LocationID
)
SELECT color, count(*) AS rows,
       count(*) FILTER (WHERE p IS NULL) AS bad_pickup,
       count(*) FILTER (WHERE NOT in_range) AS out_of_range,
       count(*) FILTER (WHERE pu_n IS NULL OR do_n IS NULL) AS unknown_zone,
       count(*) FILTER (WHERE d IS NULL) AS null_dropoff,
       count(*) FILTER (WHERE minutes < 0) AS negative_minutes,
       CAST(coalesce(sum(CASE WHEN in_range AND pu_n IS NOT NULL AND do_n IS NOT NULL THEN pu_n * do_n END), 0) AS BIGINT) AS refined_rows
FROM flagged
GROUP BY color
