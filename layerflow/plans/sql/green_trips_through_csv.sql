-- Every green trip row as read back from CSV: an empty text field reads as NULL.
SELECT VendorID, NULLIF(lpep_pickup_datetime, '') AS lpep_pickup_datetime,
       NULLIF(lpep_dropoff_datetime, '') AS lpep_dropoff_datetime,
       NULLIF(store_and_fwd_flag, '') AS store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
FROM green_trips
