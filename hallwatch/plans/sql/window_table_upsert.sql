SELECT sensor_id, window_start, count(*) AS reading_count, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg,
    min(arrived_at)::DATE AS first_load, max(arrived_at)::DATE AS last_load
FROM ${windowed_readings}
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, window_start
