SELECT partition_id, msg_offset, sensor_id, event_time, temperature, humidity FROM ${decoded_sensor_messages}
