-- Fastest race lap per circuit and season; the earlier race, then the lower result id wins ties.
SELECT c.circuit_id, c.name AS circuit_name, w.series_id, w.year, w.fastest_lap_ms, w.result_id, w.race_date,
       w.driver_key, w.forename, w.surname
FROM results_wide w JOIN dim_circuit c ON c.circuit_key = w.circuit_key
WHERE w.fastest_lap_ms > 0
QUALIFY row_number() OVER (
  PARTITION BY c.circuit_id, c.name, w.series_id, w.year
  ORDER BY w.fastest_lap_ms, w.race_date NULLS LAST, w.result_id, w.driver_key
) = 1
