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
rows_in AS (
    SELECT location_id, forecast_time, run_id, started, CAST(temperature_c * 100 AS BIGINT) AS t,
           CASE WHEN temperature_c < 7 THEN 1 WHEN temperature_c > 23 THEN 2 ELSE 0 END AS action
    FROM staging JOIN successes USING (run_id)
    WHERE forecast_time IS NOT NULL AND temperature_c BETWEEN -50 AND 50
),
compared AS (
    SELECT *, row_number() OVER w AS place, t - first_value(t) OVER w AS error, action <> first_value(action) OVER w AS changed
    FROM rows_in WINDOW w AS (PARTITION BY location_id, forecast_time ORDER BY started DESC, run_id DESC)
),
sums AS (
    SELECT location_id,
           CAST(date_diff('day', CAST((started AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Tallinn' AS DATE), CAST(forecast_time AS DATE)) AS INTEGER) AS lead_days,
           count(*) AS n, CAST(sum(error) AS BIGINT) AS total, CAST(sum(abs(error)) AS BIGINT) AS size, count(*) FILTER (changed) AS action_changes
    FROM compared WHERE place > 1 GROUP BY ALL
)
SELECT location_id, lead_days, n AS comparisons,
       CAST(sign(total) * ((200 * abs(total) + n) // (2 * n)) * 0.0001 AS DECIMAL(10,4)) AS mean_error_c,
       CAST((200 * size + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS mean_abs_error_c, action_changes
FROM sums
