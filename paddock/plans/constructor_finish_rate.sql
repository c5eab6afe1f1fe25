-- Pooled finish rate per constructor name, 2019 to 2024; accidents count as finishes.
SELECT constructor_name, count(*) AS entries,
       1 - CAST(count(*) FILTER (WHERE status_category = 'Mechanical/Other') AS DOUBLE) / count(*) AS finish_rate
FROM bi_view
WHERE year BETWEEN 2019 AND 2024
GROUP BY constructor_name
