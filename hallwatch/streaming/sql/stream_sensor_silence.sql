WITH times AS (
    SELECT DISTINCT sensor_id, event_time AS last_seen FROM ${decoded_sensor_messages}
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT sensor_id, last_seen, lead(last_seen) OVER (PARTITION BY sensor_id ORDER BY last_seen) AS resumed_at
FROM times
QUALIFY coalesce(resumed_at, max(last_seen) OVER () - INTERVAL 10 SECOND) > last_seen + INTERVAL 60 SECOND
