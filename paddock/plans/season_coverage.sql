-- Per season from 2023: distinct rounds and the last race date, from the race dimension.
SELECT series_id, year, count(DISTINCT round) AS races_count, max(race_date) AS last_race
FROM dim_race
WHERE year >= 2023
GROUP BY series_id, year
