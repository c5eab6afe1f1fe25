-- Expected SQL (DuckDB) for the conformed warehouse, over the raw tables
-- registered as views under their own names.  Each query's expected SQL is
-- appended to these common table expressions.
drivers_clean AS (
  SELECT driverId, CASE WHEN NOT regexp_full_match(driverRef, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN driverRef END AS driver_ref, CASE WHEN NOT regexp_full_match(code, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN code END AS code,
         CASE WHEN NOT regexp_full_match(forename, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN forename END AS forename, CASE WHEN NOT regexp_full_match(surname, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN surname END AS surname, CASE WHEN NOT regexp_full_match(dob, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN dob END AS dob,
         CASE WHEN NOT regexp_full_match(nationality, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN nationality END AS nationality
  FROM drivers
),
dim_driver AS (
  SELECT CAST(row_number() OVER (ORDER BY driverId) AS INTEGER) AS driver_key,
         CAST(driverId AS BIGINT) AS driver_id, driver_ref, code, forename, surname,
         CASE WHEN regexp_full_match(regexp_replace(dob, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(dob, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS DATE) END AS dob, nationality
  FROM drivers_clean
),
dim_constructor AS (
  SELECT CAST(row_number() OVER (ORDER BY constructorId) AS INTEGER) AS constructor_key,
         CAST(constructorId AS BIGINT) AS constructor_id, CASE WHEN NOT regexp_full_match(constructorRef, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN constructorRef END AS constructor_ref,
         CASE WHEN NOT regexp_full_match(name, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN name END AS name, CASE WHEN NOT regexp_full_match(nationality, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN nationality END AS nationality
  FROM constructors
),
circuits_clean AS (
  SELECT circuitId, CASE WHEN NOT regexp_full_match(circuitRef, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN circuitRef END AS circuit_ref, CASE WHEN NOT regexp_full_match(name, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN name END AS name, CASE WHEN NOT regexp_full_match(location, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN location END AS location,
         CASE WHEN NOT regexp_full_match(country, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN country END AS country, lat, lng, CASE WHEN NOT regexp_full_match(alt, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN alt END AS alt
  FROM circuits
),
dim_circuit AS (
  SELECT CAST(row_number() OVER (ORDER BY circuitId) AS INTEGER) AS circuit_key,
         CAST(circuitId AS BIGINT) AS circuit_id, circuit_ref, name, location, country,
         CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS lng, CASE WHEN regexp_full_match(regexp_replace(alt, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(alt, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS INTEGER) END AS alt
  FROM circuits_clean
),
dim_status AS (
  SELECT CAST(row_number() OVER (ORDER BY statusId) AS INTEGER) AS status_key,
         CAST(statusId AS BIGINT) AS status_id, status,
         CASE WHEN status = 'Finished' OR (starts_with(status, '+') AND contains(status, 'Lap')) THEN 'Finished'
              WHEN status IN ('Accident', 'Collision', 'Spun off', 'Collision damage') THEN 'Accident'
              WHEN status IN ('Disqualified', 'Excluded', 'Did not qualify', 'Did not prequalify',
                              'Not classified', 'Withdrew', 'Not restarted', 'Underweight',
                              'Safety concerns', '107% Rule', 'Safety', 'Injured', 'Injury',
                              'Fatal accident', 'Eye injury', 'Driver unwell', 'Illness', 'Physical') THEN 'Other'
              ELSE 'Mechanical' END AS status_category
  FROM status_codes
),
races_clean AS (
  SELECT raceId, circuitId, seriesId, year, round, CASE WHEN NOT regexp_full_match(name, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN name END AS name, CASE WHEN NOT regexp_full_match(date, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN date END AS date_text
  FROM races
),
dim_race AS (
  SELECT CAST(row_number() OVER (ORDER BY r.raceId) AS INTEGER) AS race_key,
         CAST(r.raceId AS BIGINT) AS race_id, c.circuit_key, CAST(r.seriesId AS BIGINT) AS series_id,
         CAST(r.year AS INTEGER) AS year, CAST(r.round AS INTEGER) AS round, r.name,
         CASE WHEN regexp_full_match(regexp_replace(r.date_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(r.date_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS DATE) END AS race_date
  FROM races_clean r LEFT JOIN dim_circuit c ON c.circuit_id = r.circuitId
),
results_clean AS (
  SELECT resultId, raceId, driverId, constructorId, statusId, grid, CASE WHEN NOT regexp_full_match(position, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN position END AS position_text,
         positionOrder, points, laps, CASE WHEN NOT regexp_full_match(time, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN time END AS time_text, CASE WHEN NOT regexp_full_match(milliseconds, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN milliseconds END AS ms_text,
         CASE WHEN NOT regexp_full_match(fastestLap, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN fastestLap END AS fastest_lap_text, CASE WHEN NOT regexp_full_match(rank, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN rank END AS rank_text,
         CASE WHEN NOT regexp_full_match(fastestLapTime, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN fastestLapTime END AS fastest_lap_time_text, CASE WHEN NOT regexp_full_match(fastestLapSpeed, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN fastestLapSpeed END AS speed_text
  FROM results
),
fact_rows AS (
  SELECT CAST(x.resultId AS BIGINT) AS result_id, r.race_key, d.driver_key, k.constructor_key,
         s.status_key, CAST(x.statusId AS BIGINT) AS status_id,
         CAST(x.raceId AS BIGINT) AS race_id, CAST(x.driverId AS BIGINT) AS driver_id,
         CAST(x.constructorId AS BIGINT) AS constructor_id,
         TRY_CAST(x.grid AS INTEGER) AS grid, CASE WHEN regexp_full_match(regexp_replace(x.position_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(x.position_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS INTEGER) END AS position,
         TRY_CAST(x.positionOrder AS INTEGER) AS position_order,
         TRY_CAST(x.points AS DECIMAL(6,2)) AS points, TRY_CAST(x.laps AS INTEGER) AS laps,
         x.time_text, CASE WHEN regexp_full_match(regexp_replace(x.ms_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(x.ms_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS INTEGER) END AS milliseconds, CASE WHEN regexp_full_match(regexp_replace(x.fastest_lap_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(x.fastest_lap_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS INTEGER) END AS fastest_lap,
         CASE WHEN regexp_full_match(regexp_replace(x.rank_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(x.rank_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS INTEGER) END AS rank, x.fastest_lap_time_text,
         TRY_CAST(round_even(CASE WHEN regexp_full_match(regexp_replace(x.fastest_lap_time_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '([+-]?[0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN (CAST(regexp_extract(regexp_replace(x.fastest_lap_time_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^([+-]?[0-9]+):', 1) AS BIGINT) * 60 + CAST(regexp_extract(regexp_replace(x.fastest_lap_time_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^[+-]?[0-9]+:(.*)$', 1) AS DOUBLE)) * 1000 WHEN regexp_full_match(regexp_replace(x.fastest_lap_time_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(x.fastest_lap_time_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS DOUBLE) * 1000 END, 0) AS INTEGER) AS fastest_lap_ms,
         CASE WHEN regexp_full_match(regexp_replace(x.speed_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x.speed_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS DECIMAL(8,3)) END AS fastest_lap_speed
  FROM results_clean x
  JOIN dim_race r ON r.race_id = x.raceId
  JOIN dim_driver d ON d.driver_id = x.driverId
  JOIN dim_constructor k ON k.constructor_id = x.constructorId
  LEFT JOIN dim_status s ON s.status_id = x.statusId
),
fact_race_results AS (
  SELECT CAST(row_number() OVER (ORDER BY result_id) AS BIGINT) AS result_key, *
  FROM fact_rows
),
qualifying_clean AS (
  SELECT qualifyId, raceId, driverId, constructorId, position,
         CASE WHEN NOT regexp_full_match(q1, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN q1 END AS q1_text, CASE WHEN NOT regexp_full_match(q2, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN q2 END AS q2_text, CASE WHEN NOT regexp_full_match(q3, '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*') THEN q3 END AS q3_text
  FROM qualifying
),
fact_qualifying AS (
  SELECT CAST(row_number() OVER (ORDER BY q.qualifyId) AS BIGINT) AS qualify_key,
         CAST(q.qualifyId AS BIGINT) AS qualify_id, r.race_key, d.driver_key, k.constructor_key,
         TRY_CAST(q.position AS INTEGER) AS position, q.q1_text, q.q2_text, q.q3_text,
         TRY_CAST(round_even(CASE WHEN regexp_full_match(regexp_replace(q.q1_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '([+-]?[0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN (CAST(regexp_extract(regexp_replace(q.q1_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^([+-]?[0-9]+):', 1) AS BIGINT) * 60 + CAST(regexp_extract(regexp_replace(q.q1_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^[+-]?[0-9]+:(.*)$', 1) AS DOUBLE)) * 1000 WHEN regexp_full_match(regexp_replace(q.q1_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(q.q1_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS DOUBLE) * 1000 END, 0) AS INTEGER) AS q1_ms, TRY_CAST(round_even(CASE WHEN regexp_full_match(regexp_replace(q.q2_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '([+-]?[0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN (CAST(regexp_extract(regexp_replace(q.q2_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^([+-]?[0-9]+):', 1) AS BIGINT) * 60 + CAST(regexp_extract(regexp_replace(q.q2_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^[+-]?[0-9]+:(.*)$', 1) AS DOUBLE)) * 1000 WHEN regexp_full_match(regexp_replace(q.q2_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(q.q2_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS DOUBLE) * 1000 END, 0) AS INTEGER) AS q2_ms, TRY_CAST(round_even(CASE WHEN regexp_full_match(regexp_replace(q.q3_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '([+-]?[0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN (CAST(regexp_extract(regexp_replace(q.q3_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^([+-]?[0-9]+):', 1) AS BIGINT) * 60 + CAST(regexp_extract(regexp_replace(q.q3_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '^[+-]?[0-9]+:(.*)$', 1) AS DOUBLE)) * 1000 WHEN regexp_full_match(regexp_replace(q.q3_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(q.q3_text, '^[\p{Z}\x{0009}-\x{000D}\x{0085}]+|[\p{Z}\x{0009}-\x{000D}\x{0085}]+$', '', 'g') AS DOUBLE) * 1000 END, 0) AS INTEGER) AS q3_ms
  FROM qualifying_clean q
  JOIN dim_race r ON r.race_id = q.raceId
  JOIN dim_driver d ON d.driver_id = q.driverId
  JOIN dim_constructor k ON k.constructor_id = q.constructorId
),
results_wide AS (
  SELECT f.*, r.series_id, r.year, r.round, r.race_date, r.name AS race_name, r.circuit_key,
         d.forename, d.surname, d.nationality AS driver_nationality,
         k.name AS constructor_name, k.nationality AS constructor_nationality,
         s.status, s.status_category,
         CASE WHEN s.status_category IN ('Finished', 'Accident') THEN s.status_category
              ELSE 'Mechanical/Other' END AS status_category_bi
  FROM fact_rows f
  JOIN dim_race r USING (race_key)
  JOIN dim_driver d USING (driver_key)
  JOIN dim_constructor k USING (constructor_key)
  LEFT JOIN dim_status s USING (status_key)
),
bi_view AS (
  SELECT w.result_id,
         w.forename || ' ' || w.surname AS driver_name, w.driver_nationality,
         w.constructor_name, w.constructor_nationality,
         c.name AS circuit_name, c.country AS circuit_country,
         w.year, w.round, w.race_date, w.race_name, w.grid, w.position_order AS finish_position,
         CAST(w.points AS DOUBLE) AS points, w.laps, w.status, w.status_category_bi AS status_category,
         CASE WHEN w.grid > 0 THEN w.grid - w.position_order END AS grid_delta, w.series_id
  FROM results_wide w
  JOIN dim_circuit c ON c.circuit_key = w.circuit_key
  WHERE w.status_key IS NOT NULL
)
