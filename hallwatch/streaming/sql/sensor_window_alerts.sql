WITH windowed AS (SELECT * FROM ${windowed_messages} WHERE sensor_id IS NOT NULL),
windows AS (
    SELECT sensor_id, window_start, window_end, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM windowed
    WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM windowed)
    GROUP BY sensor_id, window_start, window_end
)
SELECT DISTINCT sensor_id, window_start, code::VARCHAR AS code, window_end, t_avg, h_avg
FROM windows JOIN alert_rules ON code IS NOT NULL AND ${rule_fires}
