-- Box-plot figures of places gained from a real grid slot per name, 2020 to 2024.
SELECT driver_name, count(*) AS starts, min(grid_delta) AS min_delta,
       quantile_cont(CAST(grid_delta AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(grid_delta AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(grid_delta AS DOUBLE), 0.75) AS q3,
       max(grid_delta) AS max_delta
FROM bi_view
WHERE year BETWEEN 2020 AND 2024 AND grid_delta IS NOT NULL
GROUP BY driver_name
