WITH ranked AS (
    SELECT run_id, location_id, forecast_time, temperature_c, price_eur_mwh, fetched_at, source_url,
           first_value(location_name) OVER w_first AS location_name,
           first_value(latitude) OVER w_first AS latitude,
           first_value(longitude) OVER w_first AS longitude,
           row_number() OVER (PARTITION BY run_id, location_id, forecast_time ORDER BY load_seq DESC) AS rn
    FROM weather_hourly_raw
    WINDOW w_first AS (PARTITION BY run_id, location_id, forecast_time ORDER BY load_seq ASC)
),
staging AS (
    SELECT run_id, location_id, location_name, latitude, longitude, forecast_time,
           temperature_c, price_eur_mwh, fetched_at, source_url
    FROM ranked WHERE rn = 1
),
fact AS (
    SELECT run_id, location_id, forecast_time, CAST(forecast_time AS DATE) AS forecast_date,
           temperature_c, price_eur_mwh, fetched_at
    FROM staging
    WHERE price_eur_mwh IS NOT NULL AND forecast_time IS NOT NULL
      AND location_id IN (SELECT location_id FROM dim_location)
)
SELECT run_id, location_id, forecast_time, forecast_date, temperature_c, price_eur_mwh, fetched_at FROM fact
