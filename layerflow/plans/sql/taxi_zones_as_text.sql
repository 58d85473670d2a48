-- Every zone row with the id as text.
SELECT CAST(LocationID AS VARCHAR) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
