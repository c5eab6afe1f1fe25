-- 0/1 flags on every dashboard row.
SELECT result_id, is_win, is_podium, is_dnf, is_mechanical, is_finished FROM (
  SELECT *,
         CASE WHEN finish_position = 1 THEN 1 ELSE 0 END AS is_win,
         CASE WHEN finish_position <= 3 THEN 1 ELSE 0 END AS is_podium,
         CASE WHEN status_category <> 'Finished' THEN 1 ELSE 0 END AS is_dnf,
         CASE WHEN status_category = 'Mechanical/Other' THEN 1 ELSE 0 END AS is_mechanical,
         CASE WHEN status_category = 'Finished' THEN 1 ELSE 0 END AS is_finished
  FROM bi_view
)
