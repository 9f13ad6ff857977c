WITH staging AS (
    SELECT run_id, location_id, forecast_time, temperature_c, price_eur_mwh, fetched_at
    FROM weather_hourly_raw
    QUALIFY row_number() OVER (PARTITION BY run_id, location_id, forecast_time ORDER BY load_seq DESC) = 1
),
hours AS (
    SELECT run_id, location_id, CAST(forecast_time AS DATE) AS forecast_date, location_name, forecast_time,
           CAST(price_eur_mwh * 100 AS BIGINT) AS cents, s.temperature_c < 7 OR s.temperature_c > 23 AS action
    FROM staging s JOIN dim_location USING (location_id)
    WHERE price_eur_mwh IS NOT NULL AND forecast_time IS NOT NULL AND s.temperature_c IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (day ORDER BY cents, forecast_time) <= count(*) FILTER (action) OVER day AS cheap
    FROM hours WINDOW day AS (PARTITION BY run_id, location_id, forecast_date)
),
-- Costs in 1/100000 euro are exact integers.
days AS (
    SELECT run_id, location_id, forecast_date, location_name, CAST(count(*) FILTER (action) AS INTEGER) AS needed_hours,
           coalesce(list(forecast_time ORDER BY forecast_time) FILTER (cheap), []) AS cheapest_times,
           CAST(coalesce(sum(5 * cents) FILTER (action), 0) AS BIGINT) AS rule, CAST(coalesce(sum(5 * cents) FILTER (cheap), 0) AS BIGINT) AS least
    FROM ranked GROUP BY ALL
),
rounded AS (
    SELECT *, sign(rule) * ((abs(rule) + 500) // 1000) AS rule_cents, sign(least) * ((abs(least) + 500) // 1000) AS least_cents FROM days
)
SELECT run_id, location_id, forecast_date, location_name, needed_hours, cheapest_times,
       CAST(rule_cents * 0.01 AS DECIMAL(10,2)) AS rule_based_cost_eur,
       CAST(least_cents * 0.01 AS DECIMAL(10,2)) AS cheapest_cost_eur,
       CAST((rule_cents - least_cents) * 0.01 AS DECIMAL(10,2)) AS shift_savings_eur
FROM rounded
