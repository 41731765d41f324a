WITH windows AS (
    SELECT room_id, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
    FROM (SELECT *, ${window_starts} AS window_start FROM ${sound_readings}) JOIN sensors USING (sensor_id)
    WHERE room_id IS NOT NULL
    GROUP BY room_id, window_start
),
rooms AS (
    SELECT room_id, count(*) AS n, list(t_avg ORDER BY t_avg) AS t, list(h_avg ORDER BY h_avg) AS h
    FROM windows
    GROUP BY room_id
)
SELECT room_id, n AS window_count,
    floor(h[(n + 19) // 20])::BIGINT AS humidity_min, ceil(h[(19 * n + 19) // 20])::BIGINT AS humidity_max,
    floor(t[(n + 19) // 20])::BIGINT AS temperature_min, ceil(t[(19 * n + 19) // 20])::BIGINT AS temperature_max
FROM rooms
WHERE n >= 30
