WITH alerts AS (
    SELECT DISTINCT window_start, code, window_end FROM ${usable_alerts}
    WHERE window_end = window_start + INTERVAL 60 SECOND
)
SELECT window_start, code, window_end, count(*) AS reading_count,
    min(temperature) FILTER (NOT isnan(temperature)) AS t_min, max(temperature) FILTER (NOT isnan(temperature)) AS t_max,
    min(humidity) FILTER (NOT isnan(humidity)) AS h_min, max(humidity) FILTER (NOT isnan(humidity)) AS h_max
FROM alerts JOIN ${decoded_sensor_messages} ON event_time >= window_start AND event_time < window_end
GROUP BY ALL
