-- Running points of each driver through each season, by round (RANGE frame: ties in a round share a total).
SELECT result_id, driver_key, series_id, year, round, points,
       CAST(sum(points) OVER (PARTITION BY driver_key, series_id, year ORDER BY round
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(16,2)) AS cumulative_points
FROM results_wide
