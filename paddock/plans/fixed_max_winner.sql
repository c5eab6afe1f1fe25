-- Every dashboard row with the alphabetically last winner's name.
SELECT result_id, (SELECT max(driver_name) FROM bi_view WHERE finish_position = 1) AS caption
FROM bi_view
