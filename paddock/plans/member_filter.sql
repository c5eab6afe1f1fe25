-- Rows of the five all-time top-scoring names (keep mode).
WITH top AS (
  SELECT driver_name FROM bi_view WHERE driver_name IS NOT NULL GROUP BY driver_name
  ORDER BY sum(points) DESC NULLS LAST, driver_name ASC LIMIT 5
)
SELECT result_id, driver_name, year, points FROM bi_view WHERE driver_name IN (SELECT driver_name FROM top)
