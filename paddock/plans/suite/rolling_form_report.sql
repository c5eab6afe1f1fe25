-- Five-race rolling mean of points through :year for every driver with surname :surname.
SELECT f.result_id, f.driver_key, d.forename, d.surname, r.series_id, r.round, r.race_date, f.points,
       CAST(ROUND(AVG(f.points) OVER (PARTITION BY f.driver_key, r.series_id, r.year
                                      ORDER BY r.round, f.result_id
                                      ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 2) AS DECIMAL(10, 2))
         AS rolling_5race_form
FROM fact_race_results f
JOIN dim_race r ON r.race_key = f.race_key
JOIN dim_driver d ON d.driver_key = f.driver_key
WHERE r.year = :year AND d.surname = :surname
ORDER BY f.driver_key, r.round, f.result_id
