-- Departures and arrivals per zone and hour, with arrivals less departures summed from midnight on.
WITH events AS (
  SELECT pickup_zone_id AS zone_id, date_trunc('hour', pickup_time) AS hour_start, 1 AS departures, 0 AS arrivals FROM refined_trips
  UNION ALL
  SELECT dropoff_zone_id, date_trunc('hour', dropoff_time), 0, 1 FROM refined_trips WHERE dropoff_time IS NOT NULL
), hourly AS (
  SELECT zone_id, hour_start, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals
  FROM events GROUP BY ALL
)
SELECT h.*, (
  SELECT CAST(sum(e.arrivals - e.departures) AS BIGINT) FROM hourly e
  WHERE e.zone_id = h.zone_id AND CAST(e.hour_start AS DATE) = CAST(h.hour_start AS DATE) AND e.hour_start <= h.hour_start
) AS day_balance
FROM hourly h
