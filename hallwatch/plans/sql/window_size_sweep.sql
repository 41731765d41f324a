WITH lengths AS (SELECT unnest([60, 300, 900, 3600]) AS window_seconds),
windows AS (
    SELECT window_seconds, window_no, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM (
        SELECT *, floor(epoch(event_time) / (window_seconds / 2)) - unnest([0, 1]) AS window_no
        FROM readings, lengths
        WHERE event_time IS NOT NULL
    )
    GROUP BY window_seconds, window_no
)
SELECT window_seconds, code::VARCHAR AS code, count(DISTINCT window_no) AS window_count,
    count(DISTINCT window_no) FILTER (${rule_fires}) AS fired_windows
FROM (SELECT * FROM lengths, alert_rules WHERE code IS NOT NULL) LEFT JOIN windows USING (window_seconds)
GROUP BY ALL
