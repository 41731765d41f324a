SELECT sensor_id, event_time, temperature, humidity FROM readings
