WITH complete AS ${sliding_window_avg},
timely AS (
    SELECT window_start, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM ${windowed_readings}
    WHERE arrived_at <= window_start + INTERVAL 70 SECOND
    GROUP BY window_start
),
due AS (SELECT window_start, code FROM complete JOIN alert_rules ON code IS NOT NULL AND ${rule_fires}),
sent AS (SELECT window_start, code FROM timely JOIN alert_rules ON code IS NOT NULL AND ${rule_fires}),
changes AS (
    SELECT *, 'raise' AS correction FROM (FROM due EXCEPT FROM sent)
    UNION ALL
    SELECT *, 'retract' FROM (FROM sent EXCEPT FROM due)
)
SELECT window_start, code::VARCHAR AS code, correction,
    timely.t_avg AS timely_t_avg, timely.h_avg AS timely_h_avg, complete.t_avg, complete.h_avg
FROM changes JOIN complete USING (window_start) LEFT JOIN timely USING (window_start)
