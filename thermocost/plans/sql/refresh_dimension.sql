WITH seed_rows AS (SELECT DISTINCT location_id, location_name, country, county, location_type, latitude, longitude, display_order, is_active FROM location_seed),
seed_ok AS (
    SELECT * FROM seed_rows
    WHERE location_id IN (SELECT location_id FROM seed_rows GROUP BY location_id HAVING count(*) = 1)
),
refreshed AS (
    SELECT location_id, location_name, country, county, location_type, latitude, longitude, display_order, is_active FROM seed_ok
    UNION ALL
    SELECT location_id, location_name, country, county, location_type, latitude, longitude, display_order, false
    FROM dim_location WHERE location_id NOT IN (SELECT location_id FROM seed_ok)
)
SELECT location_id, location_name,
       coalesce(nullif(country, ''), 'Eesti') AS country,
       coalesce(nullif(county, ''), 'Täpsustamata') AS county,
       coalesce(nullif(location_type, ''), 'asula') AS location_type,
       latitude, longitude,
       CAST(coalesce(display_order, 999) AS INTEGER) AS display_order,
       coalesce(is_active, false) AS is_active
FROM refreshed
