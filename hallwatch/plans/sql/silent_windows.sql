SELECT window_start, t_avg, h_avg, coalesce(isnan(t_avg + h_avg), true) AS blind
FROM ${sliding_window_avg} ANTI JOIN alert_rules ON ${rule_fires}
