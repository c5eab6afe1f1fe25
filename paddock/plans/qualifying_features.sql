-- Features of each qualifying entry: those after the driver's last race on an earlier day.
WITH f AS (
  SELECT result_id, driver_key, race_date,
         sum(CAST(points AS DOUBLE)) OVER w5 / count(points) OVER w5 AS rolling_form_index,
         round_even(CAST(sum(CAST(status_category = 'Finished' AS INTEGER)) OVER wg AS DOUBLE) / row_number() OVER wg * 100 * 10, 0) / 10 AS reliability_rate,
         CASE WHEN grid > 0 THEN sum(CASE WHEN grid > 0 THEN grid - position_order END) OVER wg / count(CASE WHEN grid > 0 THEN grid - position_order END) OVER wg END AS grid_delta_running_avg
  FROM results_wide
  WHERE status_key IS NOT NULL
  WINDOW w5 AS (PARTITION BY driver_key, series_id, year ORDER BY race_date ASC NULLS LAST, result_id ASC ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         wg AS (PARTITION BY driver_key, series_id, year ORDER BY race_date ASC NULLS LAST, result_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
last_of_day AS (
  SELECT * FROM f WHERE race_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY driver_key, race_date ORDER BY result_id DESC) = 1
),
entries AS (
  SELECT q.qualify_id, q.race_key, q.driver_key, r.race_date FROM fact_qualifying q JOIN dim_race r USING (race_key)
)
SELECT e.qualify_id, e.race_key, e.driver_key, e.race_date, l.result_id AS last_result_id, l.race_date AS last_race_date,
       CAST(e.race_date - l.race_date AS INTEGER) AS days_since, l.rolling_form_index, l.reliability_rate, l.grid_delta_running_avg
FROM entries e ASOF LEFT JOIN last_of_day l ON e.driver_key = l.driver_key AND e.race_date > l.race_date
