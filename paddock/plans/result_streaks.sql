-- Longest unbroken run of each kind per driver and series, the earliest of equally long ones.
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY driver_key, series_id ORDER BY race_date ASC NULLS LAST, result_id) AS place
  FROM results_wide WHERE status_key IS NOT NULL
),
kinds AS (
  SELECT *, 'win' AS streak FROM ordered WHERE position_order = 1
  UNION ALL SELECT *, 'podium' FROM ordered WHERE position_order <= 3
  UNION ALL SELECT *, 'points' FROM ordered WHERE points > 0
  UNION ALL SELECT *, 'retirement' FROM ordered WHERE status_category <> 'Finished'
),
islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY driver_key, series_id, streak ORDER BY place) AS island FROM kinds
),
runs AS (
  SELECT driver_key, forename, surname, series_id, streak, count(*) AS length, min(place) AS first_place,
         arg_min(result_id, place) AS first_result_id, arg_max(result_id, place) AS last_result_id,
         arg_min(race_date, place) AS first_race_date, arg_max(race_date, place) AS last_race_date
  FROM islands GROUP BY driver_key, forename, surname, series_id, streak, island
)
SELECT driver_key, forename, surname, series_id, streak, length, first_result_id, last_result_id, first_race_date, last_race_date
FROM runs
QUALIFY row_number() OVER (PARTITION BY driver_key, series_id, streak ORDER BY length DESC, first_place) = 1
