WITH dim AS (SELECT * FROM dim_location)
SELECT 'dim_location_has_active_rows' AS test_name,
       CASE WHEN failed_rows = 0 THEN 'passed' ELSE 'failed' END AS status, failed_rows
FROM (SELECT CAST(CASE WHEN count(*) FILTER (WHERE is_active) = 0 THEN 1 ELSE 0 END AS INTEGER) AS failed_rows FROM dim) AS c
