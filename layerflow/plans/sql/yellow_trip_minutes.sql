-- Whole-minute duration of each yellow trip, rounded half away from zero.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       round((epoch(date_trunc('second', CASE WHEN regexp_matches(trim(tpep_dropoff_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(tpep_dropoff_datetime) AS TIMESTAMP) END))
            - epoch(date_trunc('second', CASE WHEN regexp_matches(trim(tpep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END))) / 60.0) AS trip_minutes
FROM yellow_trips
