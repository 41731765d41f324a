WITH arrivals AS (
    SELECT reading_id, sensor_id, epoch_us(max(event_time) OVER earlier) - epoch_us(event_time) AS behind
    FROM readings
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY arrived_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT delay_seconds, count(reading_id) AS reading_count,
    count(*) FILTER (behind > delay_seconds * 1e6) AS late_count,
    count(DISTINCT sensor_id) FILTER (behind > delay_seconds * 1e6) AS late_sensors
FROM (SELECT unnest([0, 10, 30, 60, 300, 3600]) AS delay_seconds) LEFT JOIN arrivals ON true
GROUP BY delay_seconds
