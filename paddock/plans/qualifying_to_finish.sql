-- Per driver-season: mean qualifying place against mean best finishing order in the same races.
WITH finish AS (
  SELECT race_key, driver_key, series_id, year, forename, surname, min(position_order) AS finish_position
  FROM results_wide GROUP BY race_key, driver_key, series_id, year, forename, surname
),
paired AS (
  SELECT f.*, q.position AS qualifying_position
  FROM fact_qualifying q JOIN finish f ON f.race_key = q.race_key AND f.driver_key = q.driver_key
),
agg AS (
  SELECT driver_key, forename, surname, series_id, year, count(*) AS races,
         sum(qualifying_position) AS q, count(qualifying_position) AS qn,
         sum(finish_position) AS f, count(finish_position) AS fn,
         sum(qualifying_position - finish_position) AS g, count(qualifying_position - finish_position) AS gn
  FROM paired GROUP BY driver_key, forename, surname, series_id, year
)
SELECT driver_key, forename, surname, series_id, year, races,
       CASE WHEN qn > 0 THEN CAST(sign(q) * ((abs(q) * 200 + qn) // (2 * qn)) / 100.0 AS DECIMAL(10,2)) END AS avg_qualifying_position,
       CASE WHEN fn > 0 THEN CAST(sign(f) * ((abs(f) * 200 + fn) // (2 * fn)) / 100.0 AS DECIMAL(10,2)) END AS avg_finish_position,
       CASE WHEN gn > 0 THEN CAST(sign(g) * ((abs(g) * 200 + gn) // (2 * gn)) / 100.0 AS DECIMAL(10,2)) END AS avg_places_gained_from_qualifying
FROM agg
