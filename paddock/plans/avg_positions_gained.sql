-- Mean places gained from a real grid slot per driver-season of 2023, at least 5 starts.
WITH g AS (
  SELECT driver_key, any_value(forename) AS forename, any_value(surname) AS surname, series_id, year,
         count(*) AS races_completed, sum(grid - position_order) AS gain, count(grid - position_order) AS n
  FROM results_wide
  WHERE year = 2023 AND grid > 0
  GROUP BY driver_key, series_id, year
)

  SELECT driver_key, forename, surname, series_id, year, races_completed,
         CASE WHEN (n) > 0 THEN CAST(sign(gain) * ((abs(gain) * 200 + (n)) // (2 * (n))) / 100.0 AS DECIMAL(10,2)) END AS avg_positions_gained
  FROM g
  WHERE races_completed >= 5
