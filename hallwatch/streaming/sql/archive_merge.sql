WITH first_messages AS (
    SELECT * FROM ${decoded_sensor_messages}
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY broker_time, partition_id, msg_offset) = 1
)
SELECT reading_id, sensor_id, event_time, temperature, humidity, arrived_at FROM readings
UNION ALL
SELECT NULL, sensor_id, event_time, temperature, humidity, broker_time
FROM first_messages ANTI JOIN readings USING (sensor_id, event_time)
