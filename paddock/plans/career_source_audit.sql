-- Career figures of drivers matched by name, next to the totals of their race results.
WITH keyed AS (
  SELECT DISTINCT *, lower(regexp_replace(regexp_replace(nfc_normalize(Driver), '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'),
                                          '[\p{Z}\x{0009}-\x{000D}\x{0085}]+', ' ', 'g')) AS k
  FROM driver_careers
),
drivers_keyed AS (
  SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(forename || ' ' || surname), '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'),
                                 '[\p{Z}\x{0009}-\x{000D}\x{0085}]+', ' ', 'g')) AS k
  FROM dim_driver
),
matched AS (
  SELECT d.driver_key, d.driver_id, c.*
  FROM drivers_keyed d JOIN keyed c ON c.k = d.k
  WHERE d.k IN (SELECT k FROM keyed GROUP BY k HAVING count(*) = 1) AND d.k IN (SELECT k FROM drivers_keyed GROUP BY k HAVING count(*) = 1)
),
totals AS (
  SELECT driver_key, count(DISTINCT race_key) AS race_entries, count(*) FILTER (position_order = 1) AS race_wins,
         count(*) FILTER (position_order <= 3) AS podiums, sum(points) AS points
  FROM results_wide GROUP BY driver_key
),
season_points AS (
  SELECT driver_key, rank() OVER (PARTITION BY series_id, year ORDER BY sum(points) DESC NULLS LAST) AS place
  FROM results_wide GROUP BY driver_key, series_id, year
),
titles AS (SELECT driver_key, count(*) AS championships FROM season_points WHERE place = 1 GROUP BY driver_key),
measures AS (
  SELECT m.driver_id, 'race_entries' AS measure, m.Race_Entries AS career_value, t.race_entries AS results_value FROM matched m LEFT JOIN totals t USING (driver_key)
  UNION ALL SELECT m.driver_id, 'race_wins', m.Race_Wins, t.race_wins FROM matched m LEFT JOIN totals t USING (driver_key)
  UNION ALL SELECT m.driver_id, 'podiums', m.Podiums, t.podiums FROM matched m LEFT JOIN totals t USING (driver_key)
  UNION ALL SELECT m.driver_id, 'points', m.Points, t.points FROM matched m LEFT JOIN totals t USING (driver_key)
  UNION ALL SELECT m.driver_id, 'championships', m.Championships, t.championships FROM matched m LEFT JOIN titles t USING (driver_key)
)
SELECT driver_id, measure, CAST(career_value AS DOUBLE) AS career_value, CAST(coalesce(results_value, 0) AS DOUBLE) AS results_value,
       CAST(career_value AS DOUBLE) - CAST(coalesce(results_value, 0) AS DOUBLE) AS difference
FROM measures
