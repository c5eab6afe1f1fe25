-- Points per constructor name, 2020 to 2024.
SELECT constructor_name, sum(points) AS total_points
FROM bi_view WHERE year BETWEEN 2020 AND 2024
GROUP BY constructor_name
