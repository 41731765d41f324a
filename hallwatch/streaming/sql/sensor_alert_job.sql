SELECT window_start, window_end, t_avg, h_avg, code::VARCHAR AS code, message
FROM ${window_averages_stream} JOIN alert_rules ON ${rule_fires}
