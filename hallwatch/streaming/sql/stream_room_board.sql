SELECT room_id, window_start, count(*) AS reading_count, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
FROM ${windowed_messages} LEFT JOIN sensors USING (sensor_id)
GROUP BY room_id, window_start
