-- The status dimension.
SELECT status_key, status_id, status FROM dim_status
