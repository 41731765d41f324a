WITH RECURSIVE fit AS (
    SELECT 0 AS pass, sensor_id, minute, t_mean, 0::DOUBLE AS temperature_offset FROM ${minute_means}
    UNION ALL
    SELECT pass + 1, sensor_id, minute, t_mean, avg(t_mean - level) OVER (PARTITION BY sensor_id)
    FROM (SELECT *, avg(t_mean - temperature_offset) OVER (PARTITION BY minute) AS level FROM fit WHERE pass < 10)
)
SELECT sensor_id, count(*) AS minute_count, any_value(temperature_offset) AS temperature_offset
FROM fit
WHERE pass = 10
GROUP BY sensor_id
