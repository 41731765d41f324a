WITH gaps AS (
    SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 1e6 AS gap
    FROM readings
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time)
),
numbered AS (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY sensor_id ORDER BY event_time) AS spell FROM gaps)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS reading_count,
    max(gap) FILTER (gap > 60) AS outage_seconds
FROM numbered
GROUP BY sensor_id, spell
