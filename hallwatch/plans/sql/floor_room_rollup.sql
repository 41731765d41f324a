WITH located AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start, unnest(['room', 'floor', 'site']) AS tier
    FROM ${sound_readings} LEFT JOIN sensors USING (sensor_id)
)
SELECT hour_start, tier, if(tier = 'site', NULL, floor_id) AS floor_id, if(tier = 'room', room_id, NULL) AS room_id,
    count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_count,
    avg(temperature) AS t_mean, avg(humidity) AS h_mean
FROM located
GROUP BY 1, 2, 3, 4
