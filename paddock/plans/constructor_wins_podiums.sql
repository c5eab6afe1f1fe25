-- Wins and podiums per constructor name in 2023.
SELECT constructor_name, CAST(sum(is_win) AS BIGINT) AS wins, CAST(sum(is_podium) AS BIGINT) AS podiums
FROM (
  SELECT *,
         CASE WHEN finish_position = 1 THEN 1 ELSE 0 END AS is_win,
         CASE WHEN finish_position <= 3 THEN 1 ELSE 0 END AS is_podium,
         CASE WHEN status_category <> 'Finished' THEN 1 ELSE 0 END AS is_dnf,
         CASE WHEN status_category = 'Mechanical/Other' THEN 1 ELSE 0 END AS is_mechanical,
         CASE WHEN status_category = 'Finished' THEN 1 ELSE 0 END AS is_finished
  FROM bi_view
) WHERE year IN (2023)
GROUP BY constructor_name
