SELECT batch_hour,
    (row_number() OVER (PARTITION BY batch_hour ORDER BY event_time NULLS FIRST, partition_id, msg_offset))::INT
        AS list_position,
    count(*) OVER (PARTITION BY batch_hour) AS batch_rows,
    sensor_id, event_time, temperature, humidity
FROM (SELECT *, date_trunc('hour', broker_time) AS batch_hour FROM ${decoded_sensor_messages})
QUALIFY list_position <= 30
