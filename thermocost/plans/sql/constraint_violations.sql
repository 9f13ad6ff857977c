SELECT 'not_null:run_id' AS rule, CAST(count(*) FILTER (WHERE run_id IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'not_null:location_id' AS rule, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'not_null:location_name' AS rule, CAST(count(*) FILTER (WHERE location_name IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'not_null:latitude' AS rule, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'not_null:longitude' AS rule, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'not_null:forecast_time' AS rule, CAST(count(*) FILTER (WHERE forecast_time IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'not_null:fetched_at' AS rule, CAST(count(*) FILTER (WHERE fetched_at IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'not_null:source_url' AS rule, CAST(count(*) FILTER (WHERE source_url IS NULL) AS BIGINT) AS violations FROM weather_hourly_raw
UNION ALL
SELECT 'primary_key', CAST(count(*) AS BIGINT) FROM (
    SELECT run_id, location_id, forecast_time FROM weather_hourly_raw
    GROUP BY run_id, location_id, forecast_time HAVING count(*) > 1) AS k
UNION ALL
SELECT 'foreign_key_run', CAST(count(*) AS BIGINT) FROM weather_hourly_raw
WHERE run_id NOT IN (SELECT run_id FROM run_ledger WHERE run_id IS NOT NULL)
UNION ALL
SELECT 'foreign_key_location', CAST(count(*) AS BIGINT) FROM weather_hourly_raw
WHERE location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL)
