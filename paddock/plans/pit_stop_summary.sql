-- Stops per driver and race, exact repeat rows counted once.
WITH stops AS (
  SELECT DISTINCT ON (raceId, driverId, stop) raceId, driverId, stop, lap, milliseconds FROM pit_stops
),
per_race AS (
  SELECT raceId, driverId, count(*) AS stops, sum(milliseconds) AS total_ms, max(milliseconds) AS longest_ms,
         min(lap) AS first_stop_lap
  FROM stops GROUP BY raceId, driverId
)
SELECT p.raceId AS race_id, p.driverId AS driver_id, r.seriesId AS series_id, CAST(r.year AS INTEGER) AS year,
       p.stops, CAST(p.total_ms AS BIGINT) AS total_ms, CAST(p.total_ms AS DOUBLE) / p.stops AS mean_ms,
       p.longest_ms, p.first_stop_lap
FROM per_race p JOIN races r ON r.raceId = p.raceId
