-- Rows of each warehouse table and the extract, next to the rows of their source.
SELECT 'dim_driver' AS table_name, (SELECT count(*) FROM dim_driver) AS row_count, 'drivers' AS source_table, (SELECT count(*) FROM drivers) AS source_rows
UNION ALL SELECT 'dim_constructor', (SELECT count(*) FROM dim_constructor), 'constructors', (SELECT count(*) FROM constructors)
UNION ALL SELECT 'dim_circuit', (SELECT count(*) FROM dim_circuit), 'circuits', (SELECT count(*) FROM circuits)
UNION ALL SELECT 'dim_status', (SELECT count(*) FROM dim_status), 'status_codes', (SELECT count(*) FROM status_codes)
UNION ALL SELECT 'dim_race', (SELECT count(*) FROM dim_race), 'races', (SELECT count(*) FROM races)
UNION ALL SELECT 'fact_race_results', (SELECT count(*) FROM fact_race_results), 'results', (SELECT count(*) FROM results)
UNION ALL SELECT 'fact_qualifying', (SELECT count(*) FROM fact_qualifying), 'qualifying', (SELECT count(*) FROM qualifying)
UNION ALL SELECT 'dashboard_extract', (SELECT count(*) FROM bi_view), 'fact_race_results', (SELECT count(*) FROM fact_race_results)
