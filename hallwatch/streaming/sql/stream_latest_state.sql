SELECT sensor_id, event_time, temperature, humidity, count(*) OVER (PARTITION BY sensor_id) AS message_count
FROM ${decoded_sensor_messages}
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY event_time DESC, broker_time DESC, partition_id DESC, msg_offset DESC
) = 1
