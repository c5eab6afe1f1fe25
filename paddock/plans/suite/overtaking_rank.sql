-- Mean places gained from a real grid slot per driver-season of :year (at least :min_races starts), ranked.
WITH gained AS (
  SELECT f.driver_key, ANY_VALUE(d.forename) AS forename, ANY_VALUE(d.surname) AS surname, r.series_id, r.year,
         COUNT(*) AS races_completed,
         CAST(ROUND(CAST(SUM(f.grid - f.position_order) AS DECIMAL(20, 0)) / COUNT(f.grid - f.position_order), 2)
              AS DECIMAL(10, 2)) AS avg_positions_gained
  FROM fact_race_results f
  JOIN dim_race r ON r.race_key = f.race_key
  JOIN dim_driver d ON d.driver_key = f.driver_key
  WHERE r.year = :year AND f.grid > 0
  GROUP BY f.driver_key, r.series_id, r.year
  HAVING COUNT(*) >= :min_races
)
SELECT *,
       CAST(DENSE_RANK() OVER (PARTITION BY series_id, year ORDER BY avg_positions_gained DESC NULLS FIRST) AS INT)
         AS overtaking_rank
FROM gained
ORDER BY series_id, year, overtaking_rank, driver_key
