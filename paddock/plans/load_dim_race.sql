-- The race dimension.
SELECT * FROM dim_race
