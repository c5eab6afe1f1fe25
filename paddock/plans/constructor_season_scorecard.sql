-- Per constructor-season: points, position, wins, podiums and reliability counts.
WITH c AS (
  SELECT constructor_key, any_value(constructor_name) AS constructor_name, series_id, year,
         count(*) AS entries, CAST(sum(points) AS DECIMAL(16,2)) AS points,
         count(*) FILTER (WHERE position_order = 1) AS wins,
         count(*) FILTER (WHERE position_order <= 3) AS podiums,
         count(*) FILTER (WHERE status_category = 'Mechanical') AS mechanical_failures,
         count(*) FILTER (WHERE status_category = 'Accident') AS accidents,
         count(*) FILTER (WHERE status_category = 'Finished') AS finishes
  FROM results_wide GROUP BY constructor_key, series_id, year
)
SELECT constructor_key, constructor_name, series_id, year, entries, points,
       CAST(rank() OVER (PARTITION BY series_id, year ORDER BY points DESC NULLS LAST) AS INTEGER) AS season_position,
       wins, podiums, mechanical_failures, accidents, finishes
FROM c
