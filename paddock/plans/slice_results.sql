-- Dashboard rows of 2020 to 2024.
SELECT result_id, driver_name, constructor_name, year, round, finish_position, points
FROM bi_view WHERE year BETWEEN 2020 AND 2024
