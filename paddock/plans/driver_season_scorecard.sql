-- Per driver-season: points, final position, wins, podiums, mean gain, final reliability.
WITH b AS (
  SELECT result_id, driver_key, forename, surname, series_id, year, race_date, status_category,
         CAST(status_category = 'Finished' AS INTEGER) AS is_finished,
         CAST(row_number() OVER w AS INTEGER) AS races_so_far,
         CAST(sum(CAST(status_category = 'Finished' AS INTEGER)) OVER w AS INTEGER) AS finishes_so_far
  FROM results_wide
  WHERE status_key IS NOT NULL
  WINDOW w AS (PARTITION BY driver_key, series_id, year ORDER BY race_date ASC NULLS LAST, result_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
latest AS (
  SELECT driver_key, forename, surname, series_id, year, races_so_far, finishes_so_far,
         round_even(CAST(finishes_so_far AS DOUBLE) / races_so_far * 100 * 10, 0) / 10 AS reliability_rate
  FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_key, series_id, year
                                 ORDER BY race_date DESC NULLS FIRST, result_id DESC) AS back
    FROM b
  ) WHERE back = 1
),
c AS (
  SELECT driver_key, any_value(forename) AS forename, any_value(surname) AS surname, series_id, year,
         count(*) AS entries, CAST(sum(points) AS DECIMAL(16,2)) AS points,
         count(*) FILTER (WHERE position_order = 1) AS wins,
         count(*) FILTER (WHERE position_order <= 3) AS podiums,
         sum(grid - position_order) FILTER (WHERE grid > 0) AS gain,
         count(grid - position_order) FILTER (WHERE grid > 0) AS starts
  FROM results_wide GROUP BY driver_key, series_id, year
)
SELECT c.driver_key, c.forename, c.surname, c.series_id, c.year, c.entries, c.points,
       CAST(rank() OVER (PARTITION BY c.series_id, c.year ORDER BY c.points DESC NULLS LAST) AS INTEGER) AS season_position,
       c.wins, c.podiums, CASE WHEN (c.starts) > 0 THEN CAST(sign(c.gain) * ((abs(c.gain) * 200 + (c.starts)) // (2 * (c.starts))) / 100.0 AS DECIMAL(10,2)) END AS avg_positions_gained,
       latest.reliability_rate AS final_reliability_rate
FROM c
LEFT JOIN latest ON latest.driver_key = c.driver_key AND latest.series_id = c.series_id AND latest.year = c.year
