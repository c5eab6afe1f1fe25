-- Retirements per name and class, with each name's total, 2020 to 2024.
WITH c AS (
  SELECT driver_name, status_category, count(*) AS dnfs
  FROM bi_view
  WHERE year BETWEEN 2020 AND 2024 AND status_category IN ('Accident', 'Mechanical/Other')
  GROUP BY driver_name, status_category
)
SELECT driver_name, status_category, dnfs, CAST(sum(dnfs) OVER (PARTITION BY driver_name) AS BIGINT) AS driver_dnfs FROM c
