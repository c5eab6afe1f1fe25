-- Per raw table and column: type, null cells (NaN counts) and rows.
SELECT 'circuits' AS table_name, 'circuitId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "circuitId" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'circuitRef' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "circuitRef" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'name' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'location' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "location" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'country' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "country" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lat' AS column_name, CAST(6 AS INTEGER) AS ordinal, 'double' AS data_type, count(*) FILTER (WHERE "lat" IS NULL OR isnan("lat")) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lng' AS column_name, CAST(7 AS INTEGER) AS ordinal, 'double' AS data_type, count(*) FILTER (WHERE "lng" IS NULL OR isnan("lng")) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'alt' AS column_name, CAST(8 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "alt" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'url' AS column_name, CAST(9 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "url" IS NULL) AS null_count, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'status_codes' AS table_name, 'statusId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "statusId" IS NULL) AS null_count, count(*) AS row_count FROM status_codes
UNION ALL
SELECT 'status_codes' AS table_name, 'status' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "status" IS NULL) AS null_count, count(*) AS row_count FROM status_codes
UNION ALL
SELECT 'constructors' AS table_name, 'constructorId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "constructorId" IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'constructorRef' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "constructorRef" IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'name' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'nationality' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "nationality" IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'url' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "url" IS NULL) AS null_count, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, 'driverId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "driverId" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'driverRef' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "driverRef" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'number' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "number" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'code' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "code" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'forename' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "forename" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'surname' AS column_name, CAST(6 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "surname" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'dob' AS column_name, CAST(7 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "dob" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'nationality' AS column_name, CAST(8 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "nationality" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'url' AS column_name, CAST(9 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "url" IS NULL) AS null_count, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'races' AS table_name, 'raceId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "raceId" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'year' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "year" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'round' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "round" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'circuitId' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "circuitId" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'name' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'date' AS column_name, CAST(6 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "date" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'time' AS column_name, CAST(7 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "time" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'url' AS column_name, CAST(8 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "url" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'races' AS table_name, 'seriesId' AS column_name, CAST(9 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "seriesId" IS NULL) AS null_count, count(*) AS row_count FROM races
UNION ALL
SELECT 'results' AS table_name, 'resultId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "resultId" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'raceId' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "raceId" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'driverId' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "driverId" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'constructorId' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "constructorId" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'number' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "number" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'grid' AS column_name, CAST(6 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "grid" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'position' AS column_name, CAST(7 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "position" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionText' AS column_name, CAST(8 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "positionText" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionOrder' AS column_name, CAST(9 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "positionOrder" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'points' AS column_name, CAST(10 AS INTEGER) AS ordinal, 'double' AS data_type, count(*) FILTER (WHERE "points" IS NULL OR isnan("points")) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'laps' AS column_name, CAST(11 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "laps" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'time' AS column_name, CAST(12 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "time" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'milliseconds' AS column_name, CAST(13 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "milliseconds" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLap' AS column_name, CAST(14 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "fastestLap" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'rank' AS column_name, CAST(15 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "rank" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapTime' AS column_name, CAST(16 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "fastestLapTime" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapSpeed' AS column_name, CAST(17 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "fastestLapSpeed" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'results' AS table_name, 'statusId' AS column_name, CAST(18 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "statusId" IS NULL) AS null_count, count(*) AS row_count FROM results
UNION ALL
SELECT 'qualifying' AS table_name, 'qualifyId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "qualifyId" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'raceId' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "raceId" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'driverId' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "driverId" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorId' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "constructorId" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'number' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "number" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'position' AS column_name, CAST(6 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "position" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q1' AS column_name, CAST(7 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "q1" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q2' AS column_name, CAST(8 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "q2" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q3' AS column_name, CAST(9 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "q3" IS NULL) AS null_count, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "raceId" IS NULL) AS null_count, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'driverId' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "driverId" IS NULL) AS null_count, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'stop' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "stop" IS NULL) AS null_count, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'lap' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "lap" IS NULL) AS null_count, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'time' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "time" IS NULL) AS null_count, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'duration' AS column_name, CAST(6 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "duration" IS NULL) AS null_count, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'milliseconds' AS column_name, CAST(7 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "milliseconds" IS NULL) AS null_count, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'driver_careers' AS table_name, 'Driver' AS column_name, CAST(1 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "Driver" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Nationality' AS column_name, CAST(2 AS INTEGER) AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "Nationality" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Seasons' AS column_name, CAST(3 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Seasons" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Championships' AS column_name, CAST(4 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Championships" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Race_Entries' AS column_name, CAST(5 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Race_Entries" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Race_Starts' AS column_name, CAST(6 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Race_Starts" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Pole_Positions' AS column_name, CAST(7 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Pole_Positions" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Race_Wins' AS column_name, CAST(8 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Race_Wins" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Podiums' AS column_name, CAST(9 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Podiums" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Fastest_Laps' AS column_name, CAST(10 AS INTEGER) AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "Fastest_Laps" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Points' AS column_name, CAST(11 AS INTEGER) AS ordinal, 'double' AS data_type, count(*) FILTER (WHERE "Points" IS NULL OR isnan("Points")) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Active' AS column_name, CAST(12 AS INTEGER) AS ordinal, 'boolean' AS data_type, count(*) FILTER (WHERE "Active" IS NULL) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Win_Rate' AS column_name, CAST(13 AS INTEGER) AS ordinal, 'double' AS data_type, count(*) FILTER (WHERE "Win_Rate" IS NULL OR isnan("Win_Rate")) AS null_count, count(*) AS row_count FROM driver_careers
UNION ALL
SELECT 'driver_careers' AS table_name, 'Podium_Rate' AS column_name, CAST(14 AS INTEGER) AS ordinal, 'double' AS data_type, count(*) FILTER (WHERE "Podium_Rate" IS NULL OR isnan("Podium_Rate")) AS null_count, count(*) AS row_count FROM driver_careers
