-- Four headline totals, 2020 to 2024.
SELECT CAST(coalesce(sum(is_dnf), 0) AS BIGINT) AS dnfs, CAST(coalesce(sum(is_podium), 0) AS BIGINT) AS podiums,
       sum(points) AS total_points, CAST(coalesce(sum(is_win), 0) AS BIGINT) AS wins
FROM (
  SELECT *,
         CASE WHEN finish_position = 1 THEN 1 ELSE 0 END AS is_win,
         CASE WHEN finish_position <= 3 THEN 1 ELSE 0 END AS is_podium,
         CASE WHEN status_category <> 'Finished' THEN 1 ELSE 0 END AS is_dnf,
         CASE WHEN status_category = 'Mechanical/Other' THEN 1 ELSE 0 END AS is_mechanical,
         CASE WHEN status_category = 'Finished' THEN 1 ELSE 0 END AS is_finished
  FROM bi_view
) WHERE year BETWEEN 2020 AND 2024
