SELECT window_start, t_avg, h_avg, rule_id, code,
    ${humidity_passes} AS humidity_ok, ${temperature_passes} AS temperature_ok, ${rule_fires} AS fired
FROM ${sliding_window_avg}, alert_rules
