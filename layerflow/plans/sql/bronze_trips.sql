-- Bronze: both raw feeds tagged with their color, time columns renamed, matched by name.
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
