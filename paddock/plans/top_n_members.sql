-- All 2020-2024 rows of the five top-scoring names of those years.
WITH y AS (SELECT * FROM bi_view WHERE year BETWEEN 2020 AND 2024),
top AS (
  SELECT driver_name FROM y GROUP BY driver_name
  ORDER BY sum(points) DESC NULLS LAST, driver_name ASC NULLS LAST LIMIT 5
)
SELECT result_id, driver_name, year, points FROM y WHERE driver_name IN (SELECT driver_name FROM top)
