-- 2024 standings by name with a flag on the season leader.
WITH t AS (SELECT driver_name, sum(points) AS total_points FROM bi_view WHERE year = 2024 GROUP BY driver_name),
leader AS (SELECT driver_name FROM t ORDER BY total_points DESC NULLS LAST, driver_name ASC NULLS LAST LIMIT 1)
SELECT driver_name, total_points,
       CASE WHEN driver_name = (SELECT driver_name FROM leader) THEN 1 ELSE 0 END AS is_leader
FROM t
