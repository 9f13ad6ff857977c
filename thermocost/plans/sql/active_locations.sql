WITH active AS (SELECT * FROM dim_location WHERE is_active)
SELECT location_id, location_name, county, latitude, longitude, display_order,
       CAST(row_number() OVER (ORDER BY display_order, location_name, location_id) AS INTEGER) AS position
FROM active
