-- Yellow pickup and dropoff text with parsed timestamps and the pickup date.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN regexp_matches(trim(tpep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS pickup_time,
       CASE WHEN regexp_matches(trim(tpep_dropoff_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(tpep_dropoff_datetime) AS TIMESTAMP) END AS dropoff_time,
       CAST(CASE WHEN regexp_matches(trim(tpep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS DATE) AS pickup_date
FROM yellow_trips
