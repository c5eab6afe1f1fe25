-- Child rows with no parent row, per id reference.
SELECT 'results' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_values
FROM results x WHERE x.raceId IS NULL OR x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'results' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_values
FROM results x WHERE x.driverId IS NULL OR x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'results' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.constructorId) AS orphan_values
FROM results x WHERE x.constructorId IS NULL OR x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'results' AS child_table, 'statusId' AS child_column, 'status_codes' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.statusId) AS orphan_values
FROM results x WHERE x.statusId IS NULL OR x.statusId NOT IN (SELECT statusId FROM status_codes WHERE statusId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_values
FROM qualifying x WHERE x.raceId IS NULL OR x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_values
FROM qualifying x WHERE x.driverId IS NULL OR x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.constructorId) AS orphan_values
FROM qualifying x WHERE x.constructorId IS NULL OR x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_values
FROM pit_stops x WHERE x.raceId IS NULL OR x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_values
FROM pit_stops x WHERE x.driverId IS NULL OR x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'races' AS child_table, 'circuitId' AS child_column, 'circuits' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.circuitId) AS orphan_values
FROM races x WHERE x.circuitId IS NULL OR x.circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)
