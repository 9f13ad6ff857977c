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
daily_agg AS (
    SELECT run_id, location_id, location_name, forecast_date,
           CAST(count(*) AS INTEGER) AS forecast_hours,
           CAST((sign(CAST(sum(CAST(temperature_c * 100 AS BIGINT)) AS BIGINT)) * ((2 * abs(CAST(sum(CAST(temperature_c * 100 AS BIGINT)) AS BIGINT)) + CAST(count(*) AS BIGINT)) // (2 * CAST(count(*) AS BIGINT)))) * 0.01 AS DECIMAL(6,2)) AS avg_temp_c,
           CAST(max(temperature_c) AS DECIMAL(6,2)) AS max_temp_c,
           CAST(sum(CASE WHEN action_needed = 'heating' THEN 1 ELSE 0 END) AS INTEGER) AS heating_hours,
           CAST(sum(CASE WHEN action_needed = 'ventilation' THEN 1 ELSE 0 END) AS INTEGER) AS ventilation_hours,
           CAST((sign(CAST(sum(CAST(price_eur_mwh * 100 AS BIGINT)) AS BIGINT)) * ((2 * abs(CAST(sum(CAST(price_eur_mwh * 100 AS BIGINT)) AS BIGINT)) + CAST(count(*) AS BIGINT)) // (2 * CAST(count(*) AS BIGINT)))) * 0.01 AS DECIMAL(10,2)) AS avg_price_eur_mwh,
           CAST((sign(CAST(sum(CASE WHEN action_needed IN ('heating', 'ventilation') THEN 5 * CAST(price_eur_mwh * 100 AS BIGINT) ELSE 0 END) AS BIGINT)) * ((2 * abs(CAST(sum(CASE WHEN action_needed IN ('heating', 'ventilation') THEN 5 * CAST(price_eur_mwh * 100 AS BIGINT) ELSE 0 END) AS BIGINT)) + 1000) // (2 * 1000))) * 0.01 AS DECIMAL(10,2)) AS rule_based_cost_eur,
           CAST((sign(CAST(sum(5 * CAST(price_eur_mwh * 100 AS BIGINT)) AS BIGINT)) * ((2 * abs(CAST(sum(5 * CAST(price_eur_mwh * 100 AS BIGINT)) AS BIGINT)) + 1000) // (2 * 1000))) * 0.01 AS DECIMAL(10,2)) AS avg_price_cost_eur
    FROM hourly
    GROUP BY run_id, location_id, location_name, forecast_date
),
daily AS (
    SELECT *, CAST(avg_price_cost_eur - rule_based_cost_eur AS DECIMAL(10,2)) AS estimated_savings_eur,
           CASE WHEN heating_hours + ventilation_hours >= 12 THEN 'Kõrgem energiavajadus'
                WHEN heating_hours + ventilation_hours >= 6 THEN 'Mõõdukas energiavajadus'
                ELSE 'Madal energiavajadus' END AS weather_risk_level
    FROM daily_agg
),
latest_hourly AS (SELECT * FROM hourly WHERE run_id IN (SELECT run_id FROM latest)),
latest_daily AS (SELECT * FROM daily WHERE run_id IN (SELECT run_id FROM latest)),
long AS (
    SELECT location_id, location_name, forecast_date, strftime(forecast_date, '%d.%m') AS date_label,
           'Küte' AS activity, heating_hours AS hours FROM latest_daily
    UNION ALL
    SELECT location_id, location_name, forecast_date, strftime(forecast_date, '%d.%m'), 'Ventilatsioon', ventilation_hours
    FROM latest_daily
),
ranks AS (
    SELECT location_name, CAST(row_number() OVER (ORDER BY sum(hours) DESC, location_name) AS INTEGER) AS location_rank
    FROM long GROUP BY location_name
)
SELECT l.location_id, l.location_name, l.forecast_date, l.date_label, l.activity, CAST(l.hours AS INTEGER) AS hours,
       r.location_rank
FROM long l JOIN ranks r ON r.location_name = l.location_name
