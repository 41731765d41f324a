SELECT sensor_id, event_time,
    last(reading_id ORDER BY arrived_at, reading_id) AS reading_id,
    last(temperature ORDER BY arrived_at, reading_id) AS temperature,
    last(humidity ORDER BY arrived_at, reading_id) AS humidity,
    count(*) AS copy_count, count(DISTINCT (temperature, humidity)) > 1 AS conflicting
FROM readings
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY sensor_id, event_time
