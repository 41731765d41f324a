WITH covered AS (
    SELECT * FROM (SELECT DISTINCT window_start, window_end FROM ${usable_alerts})
    JOIN ${sound_temperatures} ON event_time >= window_start AND event_time < window_end
),
site AS (SELECT window_start, window_end, ${mean_temperature} AS site_t_avg FROM covered GROUP BY ALL),
own AS (SELECT window_start, window_end, sensor_id, ${mean_temperature} AS sensor_t_avg FROM covered GROUP BY ALL)
SELECT window_start, window_end,
    (row_number() OVER (
        PARTITION BY window_start, window_end ORDER BY round(abs(sensor_t_avg - site_t_avg) * 10) DESC, sensor_id
    ))::INT AS sensor_rank,
    sensor_id, sensor_t_avg, site_t_avg
FROM own JOIN site USING (window_start, window_end)
QUALIFY sensor_rank <= 3
