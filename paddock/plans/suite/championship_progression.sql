-- Standing after every race of :year: running points and rank with gaps on ties.
WITH running AS (
  SELECT f.result_id, f.driver_key, d.forename, d.surname, r.series_id, r.year, r.round, r.race_date, f.points,
         SUM(f.points) OVER (PARTITION BY f.driver_key, r.series_id, r.year ORDER BY r.round) AS cumulative_points
  FROM fact_race_results f
  JOIN dim_race r ON r.race_key = f.race_key
  JOIN dim_driver d ON d.driver_key = f.driver_key
  WHERE r.year = :year
)
SELECT *,
       CAST(RANK() OVER (PARTITION BY series_id, year, round ORDER BY cumulative_points DESC NULLS FIRST) AS INT)
         AS championship_rank_after_race
FROM running
ORDER BY series_id, year, round, championship_rank_after_race, result_id
