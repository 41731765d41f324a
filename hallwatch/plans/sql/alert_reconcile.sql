WITH due AS (SELECT DISTINCT window_start, window_end, code, true AS is_due FROM ${alert_match} WHERE code IS NOT NULL),
sent AS (SELECT window_start, window_end, code, count(*) AS messages FROM ${usable_alerts} GROUP BY ALL)
SELECT window_start, code,
    CASE WHEN is_due IS NULL THEN 'unfounded' WHEN messages IS NULL THEN 'missed' ELSE 'confirmed' END AS outcome,
    coalesce(messages, 0) AS published_count, t_avg, h_avg
FROM (SELECT * FROM due FULL JOIN sent USING (window_start, window_end, code))
JOIN ${sliding_window_avg} USING (window_start, window_end)
