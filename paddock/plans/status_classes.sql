-- Every finishing status in the four-class and the three-class scheme.
SELECT status_id, status, status_category,
       CASE WHEN status_category IN ('Finished', 'Accident') THEN status_category ELSE 'Mechanical/Other' END
         AS status_category_bi
FROM dim_status
