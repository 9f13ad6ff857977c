WITH status AS (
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
)
SELECT * FROM status WHERE run_id IN (SELECT run_id FROM latest)
