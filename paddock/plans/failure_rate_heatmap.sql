-- Share of Mechanical/Other results per constructor name and year, 2019 to 2024.
SELECT constructor_name, year, count(*) AS entries,
       count(*) FILTER (WHERE status_category = 'Mechanical/Other') AS failures,
       CAST(count(*) FILTER (WHERE status_category = 'Mechanical/Other') AS DOUBLE) / count(*) AS failure_rate
FROM bi_view
WHERE year BETWEEN 2019 AND 2024
GROUP BY constructor_name, year
