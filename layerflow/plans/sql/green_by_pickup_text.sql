-- All green trips, ordered by the raw pickup text, NULL first.
SELECT * FROM green_trips ORDER BY lpep_pickup_datetime ASC NULLS FIRST
