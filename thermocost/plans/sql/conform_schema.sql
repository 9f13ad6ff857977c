WITH older AS (SELECT * EXCLUDE (price_eur_mwh, source_url) FROM weather_hourly_raw)
SELECT run_id, location_id, location_name, latitude, longitude, forecast_time, temperature_c,
       CAST(NULL AS DECIMAL(10,2)) AS price_eur_mwh, fetched_at, CAST(NULL AS VARCHAR) AS source_url, load_seq
FROM older
