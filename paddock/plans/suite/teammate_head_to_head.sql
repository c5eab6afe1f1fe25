-- Head-to-head finishing record of every teammate pair per constructor-season of :year.
WITH season AS (
  SELECT f.*, r.series_id, r.year
  FROM fact_race_results f
  JOIN dim_race r ON r.race_key = f.race_key
  WHERE r.year = :year
),
pairs AS (
  SELECT a.constructor_key, a.series_id, a.year, a.driver_key AS driver_a_key, b.driver_key AS driver_b_key,
         a.position_order AS position_a, b.position_order AS position_b
  FROM season a
  JOIN season b
    ON a.race_key = b.race_key AND a.constructor_key = b.constructor_key AND a.driver_key < b.driver_key
),
record AS (
  SELECT constructor_key, series_id, year, driver_a_key, driver_b_key,
         COUNT_IF(position_a < position_b) AS a_wins, COUNT_IF(position_a > position_b) AS b_wins,
         COUNT(*) AS races_together
  FROM pairs
  GROUP BY constructor_key, series_id, year, driver_a_key, driver_b_key
)
SELECT rec.constructor_key, k.name AS constructor_name, rec.series_id, rec.year,
       rec.driver_a_key, CONCAT(da.forename, ' ', da.surname) AS driver_a,
       rec.driver_b_key, CONCAT(db.forename, ' ', db.surname) AS driver_b,
       rec.a_wins, rec.b_wins, rec.races_together
FROM record rec
JOIN dim_constructor k ON k.constructor_key = rec.constructor_key
JOIN dim_driver da ON da.driver_key = rec.driver_a_key
JOIN dim_driver db ON db.driver_key = rec.driver_b_key
ORDER BY rec.races_together DESC, rec.constructor_key, rec.driver_a_key, rec.driver_b_key
