WITH staging AS (
    SELECT run_id, location_id, forecast_time, temperature_c, price_eur_mwh, fetched_at
    FROM weather_hourly_raw
    QUALIFY row_number() OVER (PARTITION BY run_id, location_id, forecast_time ORDER BY load_seq DESC) = 1
),
successes AS (
    SELECT run_id, fetched_at AS started FROM (
        SELECT * FROM run_ledger
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, CASE status WHEN 'error' THEN 3 WHEN 'success' THEN 2 ELSE 1 END DESC) = 1
    ) WHERE status = 'success'
),
hours AS (
    SELECT location_id, forecast_time, CAST(price_eur_mwh * 100 AS BIGINT) AS cents,
           CASE WHEN temperature_c < 7 THEN 'heating' WHEN temperature_c > 23 THEN 'ventilation' ELSE 'none' END AS action
    FROM staging JOIN successes USING (run_id)
    WHERE price_eur_mwh IS NOT NULL AND forecast_time IS NOT NULL AND temperature_c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, forecast_time ORDER BY started DESC, run_id DESC) = 1
),
-- Costs in 1/100000 euro are exact integers.
months AS (
    SELECT location_id, CAST(date_trunc('month', forecast_time) AS DATE) AS month, CAST(count(*) AS INTEGER) AS priced_hours,
           CAST(count(*) FILTER (action = 'heating') AS INTEGER) AS heating_hours,
           CAST(count(*) FILTER (action = 'ventilation') AS INTEGER) AS ventilation_hours,
           CAST(coalesce(sum(5 * cents) FILTER (action <> 'none'), 0) AS BIGINT) AS rule, CAST(sum(5 * cents) AS BIGINT) AS always
    FROM hours GROUP BY ALL
),
rounded AS (
    SELECT *, sign(rule) * ((abs(rule) + 500) // 1000) AS rule_cents, sign(always) * ((abs(always) + 500) // 1000) AS always_cents FROM months
)
SELECT location_id, month, location_name, priced_hours, heating_hours, ventilation_hours,
       CAST(rule_cents * 0.01 AS DECIMAL(12,2)) AS rule_based_cost_eur,
       CAST(always_cents * 0.01 AS DECIMAL(12,2)) AS continuous_cost_eur,
       CAST((always_cents - rule_cents) * 0.01 AS DECIMAL(12,2)) AS estimated_savings_eur
FROM rounded JOIN dim_location USING (location_id)
