WITH dim AS (SELECT * FROM dim_location)
SELECT 'active_locations_have_coordinates' AS test_name,
       CASE WHEN failed_rows = 0 THEN 'passed' ELSE 'failed' END AS status, failed_rows
FROM (SELECT CAST(count(*) FILTER (WHERE is_active AND (latitude IS NULL OR longitude IS NULL OR latitude < 57 OR latitude > 60 OR longitude < 21 OR longitude > 29)) AS INTEGER) AS failed_rows FROM dim) AS c
