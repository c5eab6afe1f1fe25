-- Mean raw grid-to-finish gain per name, 2020 to 2024, no exclusions.
SELECT driver_name, count(*) AS races,
       CAST(sum(grid - finish_position) AS DOUBLE) / count(grid - finish_position) AS avg_position_gained
FROM bi_view
WHERE year BETWEEN 2020 AND 2024
GROUP BY driver_name
