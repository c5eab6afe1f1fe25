-- The results fact.
SELECT result_key, result_id, race_key, driver_key, constructor_key, status_key, grid, position, position_order,
       points, laps, time_text, milliseconds, fastest_lap, rank, fastest_lap_time_text, fastest_lap_ms,
       fastest_lap_speed
FROM fact_race_results
