-- Share of each constructor's cars that had no mechanical failure up to a number of laps.
WITH cars AS (
  SELECT constructor_key, constructor_name, series_id, year, laps, status_category = 'Mechanical' AS failed
  FROM results_wide WHERE status_key IS NOT NULL AND laps IS NOT NULL
),
failures AS (
  SELECT constructor_key, constructor_name, series_id, year, laps, count(*) AS failures
  FROM cars WHERE failed GROUP BY ALL
),
counted AS (
  SELECT f.*, (SELECT count(*) FROM cars c WHERE c.constructor_key = f.constructor_key AND c.series_id = f.series_id
                                             AND c.year = f.year AND c.laps >= f.laps) AS at_risk
  FROM failures f
)
SELECT constructor_key, constructor_name, series_id, year, laps, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY constructor_key, series_id, year ORDER BY laps) AS surviving_share
FROM counted
