-- Yellow trips with borough and zone name at both ends.
SELECT y.file_name, y.tpep_pickup_datetime, y.tpep_dropoff_datetime, y.PULocationID,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone_name, y.DOLocationID,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone_name
FROM yellow_trips y
JOIN taxi_zones pz ON y.PULocationID = pz.LocationID
JOIN taxi_zones dz ON y.DOLocationID = dz.LocationID
