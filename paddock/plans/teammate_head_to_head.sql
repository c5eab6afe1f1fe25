-- Head-to-head record of every teammate pair per constructor-season of 2023.
WITH p AS (
  SELECT a.constructor_key, a.constructor_name, a.series_id, a.year,
         a.driver_key AS driver_a_key, a.forename || ' ' || a.surname AS driver_a,
         b.driver_key AS driver_b_key, b.forename || ' ' || b.surname AS driver_b,
         a.position_order AS pa, b.position_order AS pb
  FROM results_wide a
  JOIN results_wide b
    ON a.race_key = b.race_key AND a.constructor_key = b.constructor_key AND a.driver_key < b.driver_key
  WHERE a.year = 2023
)
SELECT constructor_key, any_value(constructor_name) AS constructor_name, series_id, year,
       driver_a_key, any_value(driver_a) AS driver_a, driver_b_key, any_value(driver_b) AS driver_b,
       count(*) FILTER (WHERE pa < pb) AS a_wins, count(*) FILTER (WHERE pa > pb) AS b_wins,
       count(*) AS races_together
FROM p
GROUP BY constructor_key, series_id, year, driver_a_key, driver_b_key
