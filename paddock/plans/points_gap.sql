-- Per season of 2024: leader by name, gap to second place and races held.
WITH totals AS (
  SELECT series_id, year, forename, surname, sum(points) AS total
  FROM results_wide WHERE year = 2024
  GROUP BY series_id, year, forename, surname
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, year
                               ORDER BY total DESC NULLS FIRST, forename ASC NULLS LAST, surname ASC NULLS LAST) AS place
  FROM totals
),
top2 AS (
  SELECT series_id, year,
         max(forename) FILTER (WHERE place = 1) AS leader_forename,
         max(surname) FILTER (WHERE place = 1) AS leader_surname,
         CAST(max(total) FILTER (WHERE place = 1) AS DECIMAL(16,2)) AS leader_points,
         CAST(max(total) FILTER (WHERE place = 2) AS DECIMAL(16,2)) AS second_points
  FROM ranked GROUP BY series_id, year
),
held AS (
  SELECT series_id, year, count(DISTINCT round) AS races FROM results_wide WHERE year = 2024 GROUP BY series_id, year
)
SELECT t.series_id, t.year, t.leader_forename, t.leader_surname, t.leader_points, t.second_points,
       CAST(t.leader_points - t.second_points AS DECIMAL(17,2)) AS points_gap, h.races
FROM top2 t JOIN held h ON h.series_id = t.series_id AND h.year = t.year
