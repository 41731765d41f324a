SELECT sensor_id, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS reading_count,
    min(micros) / 1e6 AS min_lag, median(micros) / 1e6 AS median_lag, max(micros) / 1e6 AS max_lag,
    CASE WHEN median_lag < -10 THEN 'ahead' WHEN median_lag > 10 THEN 'behind' ELSE 'ok' END AS verdict
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(event_time) AS micros FROM readings)
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY sensor_id, arrival_hour
