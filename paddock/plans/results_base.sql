-- Result rows with a known status and their attributes.
SELECT result_id, driver_key, forename, surname, constructor_key, constructor_name, race_key, series_id, year, round, race_date, grid, position_order, points, status
FROM results_wide
WHERE status_key IS NOT NULL
