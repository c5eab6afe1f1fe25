-- Points per round and running total for the top five names of 2023.
WITH y AS (SELECT * FROM bi_view WHERE year = 2023),
top AS (
  SELECT driver_name FROM y GROUP BY driver_name
  ORDER BY sum(points) DESC NULLS LAST, driver_name ASC NULLS LAST LIMIT 5
),
per_round AS (
  SELECT driver_name, round, sum(points) AS round_points
  FROM y WHERE driver_name IN (SELECT driver_name FROM top)
  GROUP BY driver_name, round
)
SELECT driver_name, round, round_points,
       sum(round_points) OVER (PARTITION BY driver_name ORDER BY round
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_round
