WITH sound AS ${sound_readings},
fits AS (
    SELECT sensor_id, avg(temperature) AS t_mean, avg(humidity) AS h_mean,
        stddev_samp(temperature) AS t_spread, stddev_samp(humidity) AS h_spread, corr(temperature, humidity) AS r
    FROM sound
    GROUP BY sensor_id
    HAVING count(*) >= 30 AND min(temperature) < max(temperature) AND min(humidity) < max(humidity) AND abs(r) <= 0.999
),
scaled AS (
    SELECT *, (temperature - t_mean) / t_spread AS t, (humidity - h_mean) / h_spread AS h
    FROM sound JOIN fits USING (sensor_id)
)
SELECT reading_id, sensor_id, temperature, humidity, (t * t - 2 * r * t * h + h * h) / (1 - r * r) AS score
FROM scaled
WHERE score > 13.8
