SELECT reading_id, sensor_id, event_time, temperature, humidity, arrived_at
FROM readings
WHERE arrived_at >= (SELECT max(arrived_at) - INTERVAL 24 HOUR FROM readings)
    OR EXISTS (SELECT 1 FROM ${usable_alerts} WHERE window_start <= event_time AND event_time < window_end)
