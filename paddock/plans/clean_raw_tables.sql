-- Per raw table: rows, columns, null cells before and after cleaning.
SELECT 'circuits' AS file, count(*) AS rows, CAST(9 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "circuitId" IS NULL) + count(*) FILTER (WHERE "circuitRef" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "location" IS NULL) + count(*) FILTER (WHERE "country" IS NULL) + count(*) FILTER (WHERE "lat" IS NULL OR isnan("lat")) + count(*) FILTER (WHERE "lng" IS NULL OR isnan("lng")) + count(*) FILTER (WHERE "alt" IS NULL) + count(*) FILTER (WHERE "url" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "circuitId" IS NULL) + count(*) FILTER (WHERE "circuitRef" IS NULL OR regexp_full_match("circuitRef", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "name" IS NULL OR regexp_full_match("name", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "location" IS NULL OR regexp_full_match("location", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "country" IS NULL OR regexp_full_match("country", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "lat" IS NULL OR isnan("lat")) + count(*) FILTER (WHERE "lng" IS NULL OR isnan("lng")) + count(*) FILTER (WHERE "alt" IS NULL OR regexp_full_match("alt", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "url" IS NULL OR regexp_full_match("url", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) AS BIGINT) AS nulls_after
FROM circuits
UNION ALL
SELECT 'status_codes' AS file, count(*) AS rows, CAST(2 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "statusId" IS NULL) + count(*) FILTER (WHERE "status" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "statusId" IS NULL) + count(*) FILTER (WHERE "status" IS NULL OR regexp_full_match("status", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) AS BIGINT) AS nulls_after
FROM status_codes
UNION ALL
SELECT 'constructors' AS file, count(*) AS rows, CAST(5 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "constructorId" IS NULL) + count(*) FILTER (WHERE "constructorRef" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "nationality" IS NULL) + count(*) FILTER (WHERE "url" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "constructorId" IS NULL) + count(*) FILTER (WHERE "constructorRef" IS NULL OR regexp_full_match("constructorRef", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "name" IS NULL OR regexp_full_match("name", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "nationality" IS NULL OR regexp_full_match("nationality", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "url" IS NULL OR regexp_full_match("url", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) AS BIGINT) AS nulls_after
FROM constructors
UNION ALL
SELECT 'drivers' AS file, count(*) AS rows, CAST(9 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "driverRef" IS NULL) + count(*) FILTER (WHERE "number" IS NULL) + count(*) FILTER (WHERE "code" IS NULL) + count(*) FILTER (WHERE "forename" IS NULL) + count(*) FILTER (WHERE "surname" IS NULL) + count(*) FILTER (WHERE "dob" IS NULL) + count(*) FILTER (WHERE "nationality" IS NULL) + count(*) FILTER (WHERE "url" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "driverRef" IS NULL OR regexp_full_match("driverRef", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "number" IS NULL OR regexp_full_match("number", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "code" IS NULL OR regexp_full_match("code", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "forename" IS NULL OR regexp_full_match("forename", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "surname" IS NULL OR regexp_full_match("surname", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "dob" IS NULL OR regexp_full_match("dob", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "nationality" IS NULL OR regexp_full_match("nationality", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "url" IS NULL OR regexp_full_match("url", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) AS BIGINT) AS nulls_after
FROM drivers
UNION ALL
SELECT 'races' AS file, count(*) AS rows, CAST(9 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "year" IS NULL) + count(*) FILTER (WHERE "round" IS NULL) + count(*) FILTER (WHERE "circuitId" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "date" IS NULL) + count(*) FILTER (WHERE "time" IS NULL) + count(*) FILTER (WHERE "url" IS NULL) + count(*) FILTER (WHERE "seriesId" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "year" IS NULL) + count(*) FILTER (WHERE "round" IS NULL) + count(*) FILTER (WHERE "circuitId" IS NULL) + count(*) FILTER (WHERE "name" IS NULL OR regexp_full_match("name", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "date" IS NULL OR regexp_full_match("date", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "time" IS NULL OR regexp_full_match("time", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "url" IS NULL OR regexp_full_match("url", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "seriesId" IS NULL) AS BIGINT) AS nulls_after
FROM races
UNION ALL
SELECT 'results' AS file, count(*) AS rows, CAST(18 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "resultId" IS NULL) + count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "constructorId" IS NULL) + count(*) FILTER (WHERE "number" IS NULL) + count(*) FILTER (WHERE "grid" IS NULL) + count(*) FILTER (WHERE "position" IS NULL) + count(*) FILTER (WHERE "positionText" IS NULL) + count(*) FILTER (WHERE "positionOrder" IS NULL) + count(*) FILTER (WHERE "points" IS NULL OR isnan("points")) + count(*) FILTER (WHERE "laps" IS NULL) + count(*) FILTER (WHERE "time" IS NULL) + count(*) FILTER (WHERE "milliseconds" IS NULL) + count(*) FILTER (WHERE "fastestLap" IS NULL) + count(*) FILTER (WHERE "rank" IS NULL) + count(*) FILTER (WHERE "fastestLapTime" IS NULL) + count(*) FILTER (WHERE "fastestLapSpeed" IS NULL) + count(*) FILTER (WHERE "statusId" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "resultId" IS NULL) + count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "constructorId" IS NULL) + count(*) FILTER (WHERE "number" IS NULL OR regexp_full_match("number", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "grid" IS NULL) + count(*) FILTER (WHERE "position" IS NULL OR regexp_full_match("position", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "positionText" IS NULL OR regexp_full_match("positionText", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "positionOrder" IS NULL) + count(*) FILTER (WHERE "points" IS NULL OR isnan("points")) + count(*) FILTER (WHERE "laps" IS NULL) + count(*) FILTER (WHERE "time" IS NULL OR regexp_full_match("time", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "milliseconds" IS NULL OR regexp_full_match("milliseconds", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "fastestLap" IS NULL OR regexp_full_match("fastestLap", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "rank" IS NULL OR regexp_full_match("rank", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "fastestLapTime" IS NULL OR regexp_full_match("fastestLapTime", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "fastestLapSpeed" IS NULL OR regexp_full_match("fastestLapSpeed", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "statusId" IS NULL) AS BIGINT) AS nulls_after
FROM results
UNION ALL
SELECT 'qualifying' AS file, count(*) AS rows, CAST(9 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "qualifyId" IS NULL) + count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "constructorId" IS NULL) + count(*) FILTER (WHERE "number" IS NULL) + count(*) FILTER (WHERE "position" IS NULL) + count(*) FILTER (WHERE "q1" IS NULL) + count(*) FILTER (WHERE "q2" IS NULL) + count(*) FILTER (WHERE "q3" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "qualifyId" IS NULL) + count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "constructorId" IS NULL) + count(*) FILTER (WHERE "number" IS NULL) + count(*) FILTER (WHERE "position" IS NULL) + count(*) FILTER (WHERE "q1" IS NULL OR regexp_full_match("q1", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "q2" IS NULL OR regexp_full_match("q2", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "q3" IS NULL OR regexp_full_match("q3", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) AS BIGINT) AS nulls_after
FROM qualifying
UNION ALL
SELECT 'pit_stops' AS file, count(*) AS rows, CAST(7 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "stop" IS NULL) + count(*) FILTER (WHERE "lap" IS NULL) + count(*) FILTER (WHERE "time" IS NULL) + count(*) FILTER (WHERE "duration" IS NULL) + count(*) FILTER (WHERE "milliseconds" IS NULL) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "raceId" IS NULL) + count(*) FILTER (WHERE "driverId" IS NULL) + count(*) FILTER (WHERE "stop" IS NULL) + count(*) FILTER (WHERE "lap" IS NULL) + count(*) FILTER (WHERE "time" IS NULL OR regexp_full_match("time", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "duration" IS NULL OR regexp_full_match("duration", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "milliseconds" IS NULL) AS BIGINT) AS nulls_after
FROM pit_stops
UNION ALL
SELECT 'driver_careers' AS file, count(*) AS rows, CAST(14 AS INTEGER) AS columns,
       CAST(count(*) FILTER (WHERE "Driver" IS NULL) + count(*) FILTER (WHERE "Nationality" IS NULL) + count(*) FILTER (WHERE "Seasons" IS NULL) + count(*) FILTER (WHERE "Championships" IS NULL) + count(*) FILTER (WHERE "Race_Entries" IS NULL) + count(*) FILTER (WHERE "Race_Starts" IS NULL) + count(*) FILTER (WHERE "Pole_Positions" IS NULL) + count(*) FILTER (WHERE "Race_Wins" IS NULL) + count(*) FILTER (WHERE "Podiums" IS NULL) + count(*) FILTER (WHERE "Fastest_Laps" IS NULL) + count(*) FILTER (WHERE "Points" IS NULL OR isnan("Points")) + count(*) FILTER (WHERE "Active" IS NULL) + count(*) FILTER (WHERE "Win_Rate" IS NULL OR isnan("Win_Rate")) + count(*) FILTER (WHERE "Podium_Rate" IS NULL OR isnan("Podium_Rate")) AS BIGINT) AS nulls_before,
       CAST(count(*) FILTER (WHERE "Driver" IS NULL OR regexp_full_match("Driver", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "Nationality" IS NULL OR regexp_full_match("Nationality", '[\p{Z}\x{0009}-\x{000D}\x{0085}]*(\\N)?[\p{Z}\x{0009}-\x{000D}\x{0085}]*')) + count(*) FILTER (WHERE "Seasons" IS NULL) + count(*) FILTER (WHERE "Championships" IS NULL) + count(*) FILTER (WHERE "Race_Entries" IS NULL) + count(*) FILTER (WHERE "Race_Starts" IS NULL) + count(*) FILTER (WHERE "Pole_Positions" IS NULL) + count(*) FILTER (WHERE "Race_Wins" IS NULL) + count(*) FILTER (WHERE "Podiums" IS NULL) + count(*) FILTER (WHERE "Fastest_Laps" IS NULL) + count(*) FILTER (WHERE "Points" IS NULL OR isnan("Points")) + count(*) FILTER (WHERE "Active" IS NULL) + count(*) FILTER (WHERE "Win_Rate" IS NULL OR isnan("Win_Rate")) + count(*) FILTER (WHERE "Podium_Rate" IS NULL OR isnan("Podium_Rate")) AS BIGINT) AS nulls_after
FROM driver_careers
