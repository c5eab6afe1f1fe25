-- The first five results in race-date order.
SELECT result_id, driver_key, race_date, points
FROM results_wide
WHERE status_key IS NOT NULL
ORDER BY race_date ASC NULLS LAST, result_id ASC
LIMIT 5
