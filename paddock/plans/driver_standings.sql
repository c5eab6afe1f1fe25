-- The 15 top names by points, 2020 to 2024.
SELECT driver_name, sum(points) AS total_points
FROM bi_view WHERE year BETWEEN 2020 AND 2024
GROUP BY driver_name
ORDER BY total_points DESC NULLS LAST, driver_name ASC NULLS LAST
LIMIT 15
