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
    SELECT location_id, temperature_c + 5 AS inside, CAST(price_eur_mwh * 100 AS BIGINT) AS cents
    FROM staging JOIN successes USING (run_id)
    WHERE price_eur_mwh IS NOT NULL AND forecast_time IS NOT NULL AND temperature_c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, forecast_time ORDER BY started DESC, run_id DESC) = 1
),
limits AS (SELECT CAST(n * 0.5 AS DECIMAL(4,1)) AS limit_c FROM range(10, 41) t(n)),
-- Costs in 1/100000 euro are exact integers.
sums AS (
    SELECT location_id, limit_c, CAST(count(*) FILTER (inside < limit_c) AS INTEGER) AS heating_hours,
           CAST(coalesce(sum(5 * cents) FILTER (inside < limit_c), 0) AS BIGINT) AS cost
    FROM hours CROSS JOIN limits GROUP BY ALL
)
SELECT location_id, limit_c, location_name, heating_hours,
       CAST(sign(cost) * ((abs(cost) + 500) // 1000) * 0.01 AS DECIMAL(12,2)) AS heating_cost_eur
FROM sums JOIN dim_location USING (location_id)
