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
status AS (
    SELECT run_id, fetched_at, source_name, forecast_days, status, message FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id
            ORDER BY logged_at DESC,
                     CASE status WHEN 'error' THEN 3 WHEN 'success' THEN 2 WHEN 'running' THEN 1 ELSE 0 END DESC,
                     fetched_at DESC, source_name DESC, forecast_days DESC, message DESC NULLS LAST) AS rn
        FROM run_ledger) AS s
    WHERE rn = 1
),
latest AS (
    SELECT run_id FROM status WHERE status = 'success' ORDER BY fetched_at DESC, run_id DESC LIMIT 1
),
latest_staging AS (SELECT * FROM staging WHERE run_id IN (SELECT run_id FROM latest))
SELECT 'forecast_time_not_null' AS test_name,
       CASE WHEN failed_rows = 0 THEN 'passed' ELSE 'failed' END AS status, failed_rows
FROM (SELECT CAST(count(*) FILTER (WHERE forecast_time IS NULL) AS INTEGER) AS failed_rows FROM latest_staging) AS c
