-- The driver dimension.
SELECT * FROM dim_driver
