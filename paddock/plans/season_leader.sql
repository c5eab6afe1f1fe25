-- The top name by points in 2024.
SELECT driver_name, sum(points) AS total_points
FROM bi_view WHERE year = 2024
GROUP BY driver_name
ORDER BY total_points DESC NULLS LAST, driver_name ASC NULLS LAST
LIMIT 1
