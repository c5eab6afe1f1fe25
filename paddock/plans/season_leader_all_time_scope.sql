-- The top name by all-time points, with its 2024 points when it raced in 2024.
WITH top AS (
  SELECT driver_name, sum(points) AS all_time_points FROM bi_view
  GROUP BY driver_name ORDER BY all_time_points DESC NULLS LAST, driver_name ASC NULLS LAST LIMIT 1
),
y AS (SELECT driver_name, sum(points) AS year_points FROM bi_view WHERE year = 2024 GROUP BY driver_name)
SELECT top.driver_name, top.all_time_points, y.year_points
FROM top JOIN y ON y.driver_name = top.driver_name
