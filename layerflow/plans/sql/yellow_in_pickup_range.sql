-- Yellow rows whose parsed pickup lies strictly inside 2019 and 2020.
SELECT * FROM yellow_trips
WHERE CASE WHEN regexp_matches(trim(tpep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END > TIMESTAMP '2018-12-31 23:59:59'
  AND CASE WHEN regexp_matches(trim(tpep_pickup_datetime), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$') THEN try_cast(trim(tpep_pickup_datetime) AS TIMESTAMP) END < TIMESTAMP '2021-01-01 00:00:00'
