SELECT file_id, line_no, count(window_start) AS fired_windows,
    min(window_start) AS first_window, max(window_start) AS last_window
FROM ${accepted_rules} LEFT JOIN ${sliding_window_avg} ON ${rule_fires}
GROUP BY file_id, line_no
