WITH staging AS (
    SELECT run_id, location_id, forecast_time, temperature_c, price_eur_mwh, fetched_at
    FROM weather_hourly_raw
    QUALIFY row_number() OVER (PARTITION BY run_id, location_id, forecast_time ORDER BY load_seq DESC) = 1
),
hours AS (
    SELECT *, CAST(forecast_time AS DATE) AS forecast_date, temperature_c + 5 < 12 OR temperature_c + 5 > 28 AS needs
    FROM staging
    WHERE price_eur_mwh IS NOT NULL AND forecast_time IS NOT NULL AND temperature_c IS NOT NULL
      AND location_id IN (SELECT location_id FROM dim_location)
),
known AS (
    SELECT forecast_time AS utc_clock, price_eur_mwh AS corrected FROM staging
    WHERE price_eur_mwh IS NOT NULL AND forecast_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY forecast_time ORDER BY fetched_at DESC, run_id DESC, location_id DESC) = 1
),
-- Summer time is three hours ahead of UTC, winter time two; of a repeated hour the first counts.
clocked AS (
    SELECT *, forecast_time - CASE
        WHEN ((forecast_time - INTERVAL 3 HOUR) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Tallinn' = forecast_time
        THEN INTERVAL 3 HOUR ELSE INTERVAL 2 HOUR END AS utc_clock
    FROM hours
),
days AS (
    SELECT run_id, location_id, forecast_date,
           CAST(count(corrected) AS INTEGER) AS matched_hours,
           CAST(count(*) - count(corrected) AS INTEGER) AS unmatched_hours,
           coalesce(sum(CAST(price_eur_mwh * 100 AS BIGINT)) FILTER (needs AND corrected IS NOT NULL), 0) AS stored_rule,
           coalesce(sum(CAST(corrected * 100 AS BIGINT)) FILTER (needs), 0) AS corrected_rule,
           coalesce(sum(CAST(price_eur_mwh * 100 AS BIGINT)) FILTER (corrected IS NOT NULL), 0) AS stored_all,
           coalesce(sum(CAST(corrected * 100 AS BIGINT)), 0) AS corrected_all
    FROM clocked LEFT JOIN known USING (utc_clock)
    GROUP BY ALL
)
-- Five kWh an hour: cents per MWh times 5 / 1000, rounded half away from zero.
SELECT run_id, location_id, forecast_date, matched_hours, unmatched_hours,
       CAST(sign(stored_rule) * ((abs(stored_rule) * 5 + 500) // 1000) * 0.01 AS DECIMAL(10,2)) AS stored_rule_cost_eur,
       CAST(sign(corrected_rule) * ((abs(corrected_rule) * 5 + 500) // 1000) * 0.01 AS DECIMAL(10,2)) AS corrected_rule_cost_eur,
       CAST(sign(stored_all) * ((abs(stored_all) * 5 + 500) // 1000) * 0.01 AS DECIMAL(10,2)) AS stored_continuous_cost_eur,
       CAST(sign(corrected_all) * ((abs(corrected_all) * 5 + 500) // 1000) * 0.01 AS DECIMAL(10,2)) AS corrected_continuous_cost_eur
FROM days
