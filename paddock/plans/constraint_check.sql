-- Every broken load rule of the conformed warehouse (empty when it may be published).
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'dim_driver' AS table_name, 'not_null' AS rule, 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver' AS table_name, 'not_null' AS rule, 'forename' AS column_name, count(*) FILTER (WHERE forename IS NULL) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver' AS table_name, 'not_null' AS rule, 'surname' AS column_name, count(*) FILTER (WHERE surname IS NULL) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver' AS table_name, 'length' AS rule, 'driver_ref' AS column_name, count(*) FILTER (WHERE length(driver_ref) > 100) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver' AS table_name, 'length' AS rule, 'code' AS column_name, count(*) FILTER (WHERE length(code) > 10) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver' AS table_name, 'length' AS rule, 'forename' AS column_name, count(*) FILTER (WHERE length(forename) > 100) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver' AS table_name, 'length' AS rule, 'surname' AS column_name, count(*) FILTER (WHERE length(surname) > 100) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver' AS table_name, 'length' AS rule, 'nationality' AS column_name, count(*) FILTER (WHERE length(nationality) > 100) AS violations FROM dim_driver
UNION ALL
SELECT 'dim_driver', 'unique', 'driver_id', coalesce(sum(n), 0) FROM (SELECT driver_id, count(*) AS n FROM dim_driver WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_constructor' AS table_name, 'not_null' AS rule, 'constructor_id' AS column_name, count(*) FILTER (WHERE constructor_id IS NULL) AS violations FROM dim_constructor
UNION ALL
SELECT 'dim_constructor' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM dim_constructor
UNION ALL
SELECT 'dim_constructor' AS table_name, 'length' AS rule, 'constructor_ref' AS column_name, count(*) FILTER (WHERE length(constructor_ref) > 100) AS violations FROM dim_constructor
UNION ALL
SELECT 'dim_constructor' AS table_name, 'length' AS rule, 'name' AS column_name, count(*) FILTER (WHERE length(name) > 150) AS violations FROM dim_constructor
UNION ALL
SELECT 'dim_constructor' AS table_name, 'length' AS rule, 'nationality' AS column_name, count(*) FILTER (WHERE length(nationality) > 100) AS violations FROM dim_constructor
UNION ALL
SELECT 'dim_constructor', 'unique', 'constructor_id', coalesce(sum(n), 0) FROM (SELECT constructor_id, count(*) AS n FROM dim_constructor WHERE constructor_id IS NOT NULL GROUP BY constructor_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_circuit' AS table_name, 'not_null' AS rule, 'circuit_id' AS column_name, count(*) FILTER (WHERE circuit_id IS NULL) AS violations FROM dim_circuit
UNION ALL
SELECT 'dim_circuit' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM dim_circuit
UNION ALL
SELECT 'dim_circuit' AS table_name, 'length' AS rule, 'circuit_ref' AS column_name, count(*) FILTER (WHERE length(circuit_ref) > 100) AS violations FROM dim_circuit
UNION ALL
SELECT 'dim_circuit' AS table_name, 'length' AS rule, 'name' AS column_name, count(*) FILTER (WHERE length(name) > 150) AS violations FROM dim_circuit
UNION ALL
SELECT 'dim_circuit' AS table_name, 'length' AS rule, 'location' AS column_name, count(*) FILTER (WHERE length(location) > 150) AS violations FROM dim_circuit
UNION ALL
SELECT 'dim_circuit' AS table_name, 'length' AS rule, 'country' AS column_name, count(*) FILTER (WHERE length(country) > 100) AS violations FROM dim_circuit
UNION ALL
SELECT 'dim_circuit', 'unique', 'circuit_id', coalesce(sum(n), 0) FROM (SELECT circuit_id, count(*) AS n FROM dim_circuit WHERE circuit_id IS NOT NULL GROUP BY circuit_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_status' AS table_name, 'not_null' AS rule, 'status_id' AS column_name, count(*) FILTER (WHERE status_id IS NULL) AS violations FROM dim_status
UNION ALL
SELECT 'dim_status' AS table_name, 'not_null' AS rule, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM dim_status
UNION ALL
SELECT 'dim_status' AS table_name, 'length' AS rule, 'status' AS column_name, count(*) FILTER (WHERE length(status) > 100) AS violations FROM dim_status
UNION ALL
SELECT 'dim_status', 'unique', 'status_id', coalesce(sum(n), 0) FROM (SELECT status_id, count(*) AS n FROM dim_status WHERE status_id IS NOT NULL GROUP BY status_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_race' AS table_name, 'not_null' AS rule, 'race_id' AS column_name, count(*) FILTER (WHERE race_id IS NULL) AS violations FROM dim_race
UNION ALL
SELECT 'dim_race' AS table_name, 'not_null' AS rule, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS violations FROM dim_race
UNION ALL
SELECT 'dim_race' AS table_name, 'not_null' AS rule, 'round' AS column_name, count(*) FILTER (WHERE round IS NULL) AS violations FROM dim_race
UNION ALL
SELECT 'dim_race' AS table_name, 'length' AS rule, 'name' AS column_name, count(*) FILTER (WHERE length(name) > 150) AS violations FROM dim_race
UNION ALL
SELECT 'dim_race', 'unique', 'race_id', coalesce(sum(n), 0) FROM (SELECT race_id, count(*) AS n FROM dim_race WHERE race_id IS NOT NULL GROUP BY race_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_race_results' AS table_name, 'not_null' AS rule, 'result_id' AS column_name, count(*) FILTER (WHERE result_id IS NULL) AS violations FROM fact_race_results
UNION ALL
SELECT 'fact_race_results' AS table_name, 'not_null' AS rule, 'race_key' AS column_name, count(*) FILTER (WHERE race_key IS NULL) AS violations FROM fact_race_results
UNION ALL
SELECT 'fact_race_results' AS table_name, 'not_null' AS rule, 'driver_key' AS column_name, count(*) FILTER (WHERE driver_key IS NULL) AS violations FROM fact_race_results
UNION ALL
SELECT 'fact_race_results' AS table_name, 'not_null' AS rule, 'constructor_key' AS column_name, count(*) FILTER (WHERE constructor_key IS NULL) AS violations FROM fact_race_results
UNION ALL
SELECT 'fact_race_results' AS table_name, 'length' AS rule, 'time_text' AS column_name, count(*) FILTER (WHERE length(time_text) > 50) AS violations FROM fact_race_results
UNION ALL
SELECT 'fact_race_results' AS table_name, 'length' AS rule, 'fastest_lap_time_text' AS column_name, count(*) FILTER (WHERE length(fastest_lap_time_text) > 20) AS violations FROM fact_race_results
UNION ALL
SELECT 'fact_race_results', 'unique', 'result_id', coalesce(sum(n), 0) FROM (SELECT result_id, count(*) AS n FROM fact_race_results WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_qualifying' AS table_name, 'not_null' AS rule, 'qualify_id' AS column_name, count(*) FILTER (WHERE qualify_id IS NULL) AS violations FROM fact_qualifying
UNION ALL
SELECT 'fact_qualifying' AS table_name, 'not_null' AS rule, 'race_key' AS column_name, count(*) FILTER (WHERE race_key IS NULL) AS violations FROM fact_qualifying
UNION ALL
SELECT 'fact_qualifying' AS table_name, 'not_null' AS rule, 'driver_key' AS column_name, count(*) FILTER (WHERE driver_key IS NULL) AS violations FROM fact_qualifying
UNION ALL
SELECT 'fact_qualifying' AS table_name, 'not_null' AS rule, 'constructor_key' AS column_name, count(*) FILTER (WHERE constructor_key IS NULL) AS violations FROM fact_qualifying
UNION ALL
SELECT 'fact_qualifying' AS table_name, 'length' AS rule, 'q1_text' AS column_name, count(*) FILTER (WHERE length(q1_text) > 20) AS violations FROM fact_qualifying
UNION ALL
SELECT 'fact_qualifying' AS table_name, 'length' AS rule, 'q2_text' AS column_name, count(*) FILTER (WHERE length(q2_text) > 20) AS violations FROM fact_qualifying
UNION ALL
SELECT 'fact_qualifying' AS table_name, 'length' AS rule, 'q3_text' AS column_name, count(*) FILTER (WHERE length(q3_text) > 20) AS violations FROM fact_qualifying
UNION ALL
SELECT 'fact_qualifying', 'unique', 'qualify_id', coalesce(sum(n), 0) FROM (SELECT qualify_id, count(*) AS n FROM fact_qualifying WHERE qualify_id IS NOT NULL GROUP BY qualify_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_race', 'reference', 'circuit_key', count(*) FROM dim_race WHERE circuit_key IS NOT NULL AND circuit_key NOT IN (SELECT circuit_key FROM dim_circuit)
UNION ALL
SELECT 'fact_race_results', 'reference', 'race_key', count(*) FROM fact_race_results WHERE race_key IS NOT NULL AND race_key NOT IN (SELECT race_key FROM dim_race)
UNION ALL
SELECT 'fact_race_results', 'reference', 'driver_key', count(*) FROM fact_race_results WHERE driver_key IS NOT NULL AND driver_key NOT IN (SELECT driver_key FROM dim_driver)
UNION ALL
SELECT 'fact_race_results', 'reference', 'constructor_key', count(*) FROM fact_race_results WHERE constructor_key IS NOT NULL AND constructor_key NOT IN (SELECT constructor_key FROM dim_constructor)
UNION ALL
SELECT 'fact_race_results', 'reference', 'status_key', count(*) FROM fact_race_results WHERE status_key IS NOT NULL AND status_key NOT IN (SELECT status_key FROM dim_status)
UNION ALL
SELECT 'fact_qualifying', 'reference', 'race_key', count(*) FROM fact_qualifying WHERE race_key IS NOT NULL AND race_key NOT IN (SELECT race_key FROM dim_race)
UNION ALL
SELECT 'fact_qualifying', 'reference', 'driver_key', count(*) FROM fact_qualifying WHERE driver_key IS NOT NULL AND driver_key NOT IN (SELECT driver_key FROM dim_driver)
UNION ALL
SELECT 'fact_qualifying', 'reference', 'constructor_key', count(*) FROM fact_qualifying WHERE constructor_key IS NOT NULL AND constructor_key NOT IN (SELECT constructor_key FROM dim_constructor)
UNION ALL
SELECT 'fact_race_results', 'range', 'points', count(*) FROM results x JOIN fact_race_results f ON f.result_id = x.resultId WHERE x.points IS NOT NULL AND NOT isnan(x.points) AND f.points IS NULL
UNION ALL
SELECT 'fact_race_results', 'range', 'fastest_lap_speed', count(*) FROM results_clean x JOIN fact_race_results f ON f.result_id = x.resultId WHERE f.fastest_lap_speed IS NULL AND regexp_full_match(trim(x.speed_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
) WHERE violations > 0
