-- The constructor dimension.
SELECT * FROM dim_constructor
