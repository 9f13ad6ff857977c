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
fact AS (
    SELECT run_id, location_id, forecast_time, CAST(forecast_time AS DATE) AS forecast_date,
           temperature_c, price_eur_mwh, fetched_at
    FROM staging
    WHERE price_eur_mwh IS NOT NULL AND forecast_time IS NOT NULL
      AND location_id IN (SELECT location_id FROM dim_location)
),
hourly AS (
    SELECT f.run_id, f.location_id, d.location_name, f.forecast_time, f.forecast_date,
           CAST(hour(f.forecast_time) AS INTEGER) AS forecast_hour,
           f.temperature_c, f.price_eur_mwh,
           CAST(f.price_eur_mwh * 0.001 AS DECIMAL(10,5)) AS price_eur_kwh,
           CASE WHEN f.temperature_c + 5 < 12 OR f.temperature_c + 5 > 28 THEN 40 ELSE 100 END AS temperature_score,
           CASE WHEN f.temperature_c + 5 < 12 OR f.temperature_c + 5 > 28 THEN 40 ELSE 100 END AS combined_score,
           CASE WHEN f.temperature_c + 5 < 12 THEN 'Küte vajalik'
                WHEN f.temperature_c + 5 > 28 THEN 'Ventilatsioon vajalik'
                ELSE 'Temperatuur sobiv' END AS suitability_label,
           CASE WHEN f.temperature_c + 5 < 12 THEN 'Hinnanguline sisetemperatuur alla 12°C'
                WHEN f.temperature_c + 5 > 28 THEN 'Hinnanguline sisetemperatuur üle 28°C'
                ELSE 'Hinnanguline sisetemperatuur sobivas vahemikus' END AS main_reason,
           CAST(f.temperature_c + 5 AS DECIMAL(6,2)) AS estimated_inside_temp_c,
           CASE WHEN f.temperature_c + 5 < 12 THEN 'heating'
                WHEN f.temperature_c + 5 > 28 THEN 'ventilation'
                ELSE 'none' END AS action_needed
    FROM fact f JOIN dim_location d ON d.location_id = f.location_id
    WHERE f.temperature_c IS NOT NULL
),
latest_hourly AS (SELECT * FROM hourly WHERE run_id IN (SELECT run_id FROM latest))
SELECT 'action_and_label_consistent' AS test_name,
       CASE WHEN failed_rows = 0 THEN 'passed' ELSE 'failed' END AS status, failed_rows
FROM (SELECT CAST(count(*) FILTER (WHERE NOT coalesce(
            (action_needed = 'heating' AND suitability_label = 'Küte vajalik')
         OR (action_needed = 'ventilation' AND suitability_label = 'Ventilatsioon vajalik')
         OR (action_needed = 'none' AND suitability_label = 'Temperatuur sobiv'), false)) AS INTEGER) AS failed_rows FROM latest_hourly) AS c
