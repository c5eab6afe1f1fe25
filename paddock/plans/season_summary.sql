-- One overview row per season with results.
WITH s AS (
  SELECT series_id, year, count(*) AS entries, count(DISTINCT driver_key) AS drivers,
         count(DISTINCT constructor_key) AS constructors, CAST(sum(points) AS DECIMAL(16,2)) AS total_points
  FROM results_wide GROUP BY series_id, year
),
cal AS (
  SELECT series_id, year, count(DISTINCT round) AS races_count, max(race_date) AS last_race
  FROM dim_race GROUP BY series_id, year
),
d AS (SELECT series_id, year, driver_key, sum(points) AS total FROM results_wide GROUP BY series_id, year, driver_key),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, year ORDER BY total DESC NULLS LAST, driver_key) AS place FROM d),
l AS (
  SELECT series_id, year,
         max(driver_key) FILTER (WHERE place = 1) AS leader_driver_key,
         CAST(max(total) FILTER (WHERE place = 1) AS DECIMAL(16,2)) AS leader_points,
         CAST(max(total) FILTER (WHERE place = 2) AS DECIMAL(16,2)) AS runner_up_points
  FROM r GROUP BY series_id, year
)
SELECT s.series_id, s.year, cal.races_count, cal.last_race, s.entries, s.drivers, s.constructors, s.total_points,
       l.leader_driver_key, l.leader_points, l.runner_up_points
FROM s
LEFT JOIN cal ON cal.series_id = s.series_id AND cal.year = s.year
LEFT JOIN l ON l.series_id = s.series_id AND l.year = s.year
