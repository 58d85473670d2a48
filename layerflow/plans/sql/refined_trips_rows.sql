-- Every refined trip row.
SELECT * FROM refined_trips
