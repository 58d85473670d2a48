-- Every yellow trip row.
SELECT * FROM yellow_trips
