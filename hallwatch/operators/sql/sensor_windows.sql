-- The averages per sensor and window.
SELECT sensor_id, window_start, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
FROM ${windowed_readings}
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, window_start
