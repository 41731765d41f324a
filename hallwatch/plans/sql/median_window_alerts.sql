WITH votes AS (
    SELECT window_start, median(temperature) AS temperature, median(humidity) AS humidity
    FROM (SELECT *, ${window_starts} AS window_start FROM ${sound_readings})
    GROUP BY window_start, sensor_id
),
windows AS (
    SELECT window_start, count(*) AS sensor_count,
        round(median(temperature) * 10) / 10 AS t_avg, round(median(humidity) * 10) / 10 AS h_avg
    FROM votes
    GROUP BY window_start
)
SELECT DISTINCT window_start, code::VARCHAR AS code, sensor_count, t_avg AS t_median, h_avg AS h_median
FROM windows JOIN alert_rules ON code IS NOT NULL AND ${rule_fires}
