-- Points per name and year, 2020 to 2024, no exclusions.
SELECT driver_name, year, sum(points) AS points
FROM bi_view WHERE year BETWEEN 2020 AND 2024
GROUP BY driver_name, year
