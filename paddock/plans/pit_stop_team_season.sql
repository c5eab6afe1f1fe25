-- Pit stops and their median time per constructor and season, copies counted once.
WITH stops AS (
  SELECT raceId, driverId, stop, min(milliseconds) AS milliseconds FROM pit_stops GROUP BY raceId, driverId, stop
),
entries AS (
  SELECT DISTINCT race_id, driver_id, constructor_key, constructor_name, series_id, year FROM results_wide
)
SELECT e.constructor_key, e.constructor_name, e.series_id, e.year, count(*) AS stops,
       CAST(median(s.milliseconds) AS DOUBLE) AS median_stop_ms
FROM stops s JOIN entries e ON e.race_id = s.raceId AND e.driver_id = s.driverId
GROUP BY e.constructor_key, e.constructor_name, e.series_id, e.year
