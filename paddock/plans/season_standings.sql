-- Points of 2024 per forename and surname, all series together.

  SELECT forename, surname, CAST(sum(points) AS DECIMAL(16,2)) AS total_points
  FROM results_wide
  WHERE year = 2024
  GROUP BY forename, surname
