WITH kept AS (
    SELECT room_id, event_time, temperature, humidity
    FROM ${decoded_sensor_messages} JOIN sensors USING (sensor_id)
    WHERE room_id IS NOT NULL AND event_time IS NOT NULL AND coalesce(temperature, humidity) IS NOT NULL
        AND coalesce(temperature BETWEEN -300 AND 300, true) AND coalesce(humidity BETWEEN 0 AND 100, true)
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, event_time ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC
    ) = 1
),
windows AS (
    SELECT room_id, window_start, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM (SELECT *, ${window_starts} AS window_start FROM kept)
    WHERE window_start + INTERVAL 70 SECOND <= (SELECT max(event_time) FROM kept)
    GROUP BY room_id, window_start
),
fired AS (
    SELECT DISTINCT windows.*, code::VARCHAR AS code FROM windows JOIN alert_rules ON code IS NOT NULL AND ${rule_fires}
),
marked AS (
    SELECT *, coalesce(window_start > lag(window_start) OVER earlier + INTERVAL 60 SECOND, true) AS opens
    FROM fired
    WINDOW earlier AS (PARTITION BY room_id, code ORDER BY window_start)
),
chained AS (
    SELECT *, max(window_start) FILTER (opens) OVER (PARTITION BY room_id, code ORDER BY window_start) AS incident_start
    FROM marked
)
SELECT room_id, code, incident_start, max(window_start) + INTERVAL 60 SECOND AS incident_end,
    count(*) AS window_count, max(t_avg) AS t_max, max(h_avg) AS h_max
FROM chained
GROUP BY room_id, code, incident_start
