-- Every zone row.
SELECT * FROM taxi_zones
