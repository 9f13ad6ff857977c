WITH seeded AS (SELECT DISTINCT location_id FROM location_seed)
SELECT location_id, location_name, country, county, location_type, latitude, longitude, display_order,
       CASE WHEN location_id IN (SELECT location_id FROM seeded) THEN is_active ELSE false END AS is_active
FROM dim_location
