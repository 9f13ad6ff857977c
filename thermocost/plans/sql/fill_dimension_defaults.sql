WITH seed AS (SELECT * FROM location_seed)
SELECT location_id, location_name,
       coalesce(nullif(country, ''), 'Eesti') AS country,
       coalesce(nullif(county, ''), 'Täpsustamata') AS county,
       coalesce(nullif(location_type, ''), 'asula') AS location_type,
       latitude, longitude,
       CAST(coalesce(display_order, 999) AS INTEGER) AS display_order,
       coalesce(is_active, false) AS is_active
FROM seed
