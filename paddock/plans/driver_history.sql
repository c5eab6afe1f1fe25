-- First 10 results by year and round of all drivers with the most common surname.
WITH chosen AS (
  SELECT surname FROM dim_driver WHERE surname IS NOT NULL
  GROUP BY surname ORDER BY count(*) DESC, surname ASC LIMIT 1
)
SELECT result_id, forename, surname, year, race_name, position, points
FROM results_wide
WHERE surname = (SELECT surname FROM chosen)
ORDER BY year ASC NULLS LAST, round ASC NULLS LAST, result_id
LIMIT 10
