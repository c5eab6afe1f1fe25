-- Mean gaps in percent to the fastest qualifying time and race lap of the field, per driver and season.
WITH times AS (
  SELECT race_key, driver_key, unnest([q1_ms, q2_ms, q3_ms]) AS ms FROM fact_qualifying
),
qualifying_best AS (
  SELECT race_key, driver_key, min(ms) AS ms FROM times WHERE ms > 0 GROUP BY race_key, driver_key
),
race_best AS (
  SELECT race_key, driver_key, min(fastest_lap_ms) AS ms FROM results_wide WHERE fastest_lap_ms > 0 GROUP BY race_key, driver_key
),
qualifying_field AS (SELECT race_key, min(ms) AS ms FROM qualifying_best GROUP BY race_key),
race_field AS (SELECT race_key, min(ms) AS ms FROM race_best GROUP BY race_key),
gaps AS (
  SELECT q.race_key, q.driver_key,
         100 * (CAST(q.ms AS DOUBLE) / qf.ms - 1) AS qualifying_gap, 100 * (CAST(r.ms AS DOUBLE) / rf.ms - 1) AS race_gap
  FROM qualifying_best q
  JOIN race_best r ON r.race_key = q.race_key AND r.driver_key = q.driver_key
  JOIN qualifying_field qf ON qf.race_key = q.race_key
  JOIN race_field rf ON rf.race_key = q.race_key
)
SELECT g.driver_key, d.forename, d.surname, r.series_id, r.year, count(*) AS races,
       avg(qualifying_gap) AS qualifying_gap_pct, avg(race_gap) AS race_gap_pct,
       avg(race_gap) - avg(qualifying_gap) AS pace_change_pct
FROM gaps g JOIN dim_race r ON r.race_key = g.race_key JOIN dim_driver d ON d.driver_key = g.driver_key
GROUP BY g.driver_key, d.forename, d.surname, r.series_id, r.year
