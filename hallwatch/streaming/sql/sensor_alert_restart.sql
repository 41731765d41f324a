WITH windowed AS (SELECT *, floor(epoch(broker_time) / 86400) AS run FROM ${windowed_messages}),
runs AS (
    SELECT run,
        max(max(event_time)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
        max(max(event_time)) OVER () AS latest
    FROM windowed
    GROUP BY run
),
windows AS (
    SELECT window_start, window_end, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM windowed JOIN runs USING (run)
    WHERE (earlier IS NULL OR window_end > earlier - INTERVAL 10 SECOND) AND window_end <= latest - INTERVAL 10 SECOND
    GROUP BY window_start, window_end
)
SELECT windows.*, code::VARCHAR AS code, message FROM windows JOIN alert_rules ON ${rule_fires}
