-- End-of-season reliability: the last season-to-date row of each driver-season.
WITH b AS (
  SELECT result_id, driver_key, forename, surname, series_id, year, race_date, status_category,
         CAST(status_category = 'Finished' AS INTEGER) AS is_finished,
         CAST(row_number() OVER w AS INTEGER) AS races_so_far,
         CAST(sum(CAST(status_category = 'Finished' AS INTEGER)) OVER w AS INTEGER) AS finishes_so_far
  FROM results_wide
  WHERE status_key IS NOT NULL
  WINDOW w AS (PARTITION BY driver_key, series_id, year ORDER BY race_date ASC NULLS LAST, result_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)

  SELECT driver_key, forename, surname, series_id, year, races_so_far, finishes_so_far,
         round_even(CAST(finishes_so_far AS DOUBLE) / races_so_far * 100 * 10, 0) / 10 AS reliability_rate
  FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_key, series_id, year
                                 ORDER BY race_date DESC NULLS FIRST, result_id DESC) AS back
    FROM b
  ) WHERE back = 1
