WITH held AS (
    SELECT reading_id, sensor_id, event_time::DATE AS event_day, temperature AS t_avg, humidity AS h_avg,
        least(30000000, epoch_us(lead(event_time) OVER series) - epoch_us(event_time)) AS micros
    FROM ${sound_readings}
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time, reading_id)
),
matched AS (SELECT DISTINCT held.*, code FROM held JOIN alert_rules ON code IS NOT NULL AND ${rule_fires})
SELECT sensor_id, event_day, code::VARCHAR AS code, count(*) AS reading_count, sum(micros) / 1e6 AS held_seconds
FROM matched
GROUP BY ALL
