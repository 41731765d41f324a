SELECT reading_id, sensor_id, event_time, temperature,
    count(*) OVER baseline AS baseline_count, avg(temperature) OVER baseline AS baseline_mean
FROM ${sound_temperatures}
WINDOW baseline AS (
    PARTITION BY sensor_id ORDER BY epoch_us(event_time) RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 6 AND abs(temperature - baseline_mean) > 5
