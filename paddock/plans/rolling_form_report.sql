-- Five-race rolling mean of points through 2023 for the drivers sharing the most common
-- surname among that year's drivers (ties to the first surname).
WITH chosen AS (
  SELECT surname
  FROM (SELECT DISTINCT driver_key, surname FROM results_wide WHERE year = 2023 AND surname IS NOT NULL)
  GROUP BY surname
  ORDER BY count(*) DESC, surname ASC
  LIMIT 1
),
win AS (
  SELECT result_id, driver_key, forename, surname, series_id, round, race_date, points,
         CAST(sum(points) OVER w * 100 AS BIGINT) AS cents, count(points) OVER w AS n
  FROM results_wide
  WHERE year = 2023 AND surname = (SELECT surname FROM chosen)
  WINDOW w AS (PARTITION BY driver_key, series_id, year ORDER BY round, result_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT result_id, driver_key, forename, surname, series_id, round, race_date, points,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((abs(cents) * 2 + n) // (2 * n)) / 100.0 AS DECIMAL(10,2)) END AS rolling_5race_form
FROM win
