WITH arrivals AS (
    SELECT *, max({'time': event_time, 'is_named': sensor_id IS NOT NULL, 'sender': sensor_id}) OVER earlier AS front
    FROM readings
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY arrived_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT front.sender AS pusher_id, count(*) AS late_count,
    count(*) FILTER (arrived_at <= event_time + INTERVAL 10 SECOND) AS needless_count,
    count(DISTINCT sensor_id) AS late_sensors
FROM arrivals
WHERE front.time > event_time + INTERVAL 10 SECOND AND sensor_id IS DISTINCT FROM front.sender
GROUP BY pusher_id
