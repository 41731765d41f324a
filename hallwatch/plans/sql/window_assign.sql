SELECT reading_id, window_start, window_start + INTERVAL 60 SECOND AS window_end, sensor_id, event_time
FROM ${windowed_readings}
