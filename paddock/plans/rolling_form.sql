-- Mean points over this race and the four before it in the driver-season.
SELECT result_id, driver_key, series_id, year, race_date, points,
       sum(CAST(points AS DOUBLE)) OVER w / count(points) OVER w AS rolling_form_index
FROM results_wide
WHERE status_key IS NOT NULL
WINDOW w AS (PARTITION BY driver_key, series_id, year ORDER BY race_date ASC NULLS LAST, result_id ASC ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
