WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id)
        - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY event_time, reading_id) AS stretch
    FROM ${sound_temperatures}
)
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, sensor_id,
    min(event_time) AS stuck_from, max(event_time) AS stuck_to, temperature, count(*) AS reading_count
FROM numbered
GROUP BY sensor_id, temperature, stretch
HAVING reading_count >= 12
