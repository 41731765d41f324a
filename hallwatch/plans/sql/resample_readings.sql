WITH points AS (
    SELECT sensor_id, epoch_us(event_time) AS micros, avg(temperature) AS level,
        lead(micros) OVER series AS next_micros, lead(level) OVER series AS next_level
    FROM ${sound_temperatures}
    GROUP BY sensor_id, micros
    WINDOW series AS (PARTITION BY sensor_id ORDER BY micros)
),
nearby AS (SELECT *, (micros // 10000000 + unnest(range(0, 8))) * 10000000 AS grid FROM points)
SELECT sensor_id, to_timestamp(grid // 1000000) AS grid_time,
    if(grid = micros, level, level + (next_level - level) * (grid - micros) / (next_micros - micros)) AS temperature,
    grid > micros AS interpolated
FROM nearby
WHERE grid = micros OR (grid > micros AND grid < next_micros AND next_micros - micros <= 60000000)
