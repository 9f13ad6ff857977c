WITH seed_rows AS (SELECT DISTINCT location_id, location_name, country, county, location_type, latitude, longitude, display_order, is_active FROM location_seed),
seed_ok AS (
    SELECT * FROM seed_rows
    WHERE location_id IN (SELECT location_id FROM seed_rows GROUP BY location_id HAVING count(*) = 1)
)
SELECT location_id, location_name, country, county, location_type, latitude, longitude, display_order, is_active FROM seed_ok
UNION ALL
SELECT location_id, location_name, country, county, location_type, latitude, longitude, display_order, is_active FROM dim_location WHERE location_id NOT IN (SELECT location_id FROM seed_ok)
