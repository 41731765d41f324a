WITH windows AS (
    SELECT window_start, window_end, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM ${windowed_messages}
    GROUP BY window_start, window_end
)
SELECT windows.*, code::VARCHAR AS code, message FROM windows JOIN alert_rules ON ${rule_fires}
