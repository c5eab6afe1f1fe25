-- The five highest-scoring names of 2024; ties at the cut decided by name.
SELECT * FROM (
  SELECT forename, surname, CAST(sum(points) AS DECIMAL(16,2)) AS total_points
  FROM results_wide
  WHERE year = 2024
  GROUP BY forename, surname
)
ORDER BY total_points DESC NULLS FIRST, forename ASC NULLS LAST, surname ASC NULLS LAST
LIMIT 5
