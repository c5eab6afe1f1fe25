-- Retirements per constructor name and class, with each team's total, 2020 to 2024.
WITH c AS (
  SELECT constructor_name, status_category, count(*) AS dnfs
  FROM bi_view
  WHERE year BETWEEN 2020 AND 2024 AND status_category IN ('Accident', 'Mechanical/Other')
  GROUP BY constructor_name, status_category
)
SELECT constructor_name, status_category, dnfs, CAST(sum(dnfs) OVER (PARTITION BY constructor_name) AS BIGINT) AS team_dnfs
FROM c
