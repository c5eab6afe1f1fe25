-- Standing after every race of 2023: running points and rank with gaps on ties.
WITH running AS (
  SELECT result_id, driver_key, forename, surname, series_id, year, round, race_date, points,
         CAST(sum(points) OVER (PARTITION BY driver_key, series_id, year ORDER BY round
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(16,2)) AS cumulative_points
  FROM results_wide
  WHERE year = 2023
)
SELECT *, CAST(rank() OVER (PARTITION BY series_id, year, round ORDER BY cumulative_points DESC NULLS FIRST) AS INTEGER)
          AS championship_rank_after_race
FROM running
