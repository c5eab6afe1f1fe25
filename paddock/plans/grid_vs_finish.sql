-- Grid against finish in 2023 for the year's three top-scoring names.
WITH y AS (SELECT * FROM bi_view WHERE year = 2023),
top AS (
  SELECT driver_name FROM y WHERE driver_name IS NOT NULL GROUP BY driver_name
  ORDER BY sum(points) DESC NULLS LAST, driver_name ASC LIMIT 3
)
SELECT result_id, driver_name, grid, finish_position, grid AS diagonal
FROM y WHERE driver_name IN (SELECT driver_name FROM top)
