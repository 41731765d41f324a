WITH windows AS (
    SELECT room_id, window_start, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM ${windowed_readings} JOIN sensors USING (sensor_id)
    GROUP BY room_id, window_start
)
SELECT room_id, window_start, rule_id, change_id, code::VARCHAR AS code, t_avg, h_avg
FROM windows JOIN ${room_rule_history} USING (room_id)
WHERE valid_from <= window_start AND (valid_to IS NULL OR window_start < valid_to) AND ${rule_fires}
