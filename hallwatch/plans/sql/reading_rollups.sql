WITH possible AS (
    SELECT unnest(['minute', 'hour', 'day']) AS grain, sensor_id, event_time,
        if(NOT isnan(temperature) AND temperature BETWEEN -300 AND 300, temperature, NULL) AS t,
        if(NOT isnan(humidity) AND humidity BETWEEN 0 AND 100, humidity, NULL) AS h
    FROM readings
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT grain, sensor_id, date_trunc(grain, event_time) AS period_start, count(*) AS reading_count,
    min(t) AS t_min, avg(t) AS t_mean, max(t) AS t_max, min(h) AS h_min, avg(h) AS h_mean, max(h) AS h_max
FROM possible
GROUP BY ALL
