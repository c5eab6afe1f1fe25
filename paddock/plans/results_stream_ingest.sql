-- Matched result rows with natural ids, as the stream leaves them in the results table.
SELECT result_id, race_id, driver_id, constructor_id, status_id, grid, position, position_order, points, laps,
       time_text, milliseconds, fastest_lap_time_text, fastest_lap_ms
FROM fact_rows
