-- The decoded sensor messages in batches of 50.
SELECT *, (row_number() OVER (ORDER BY broker_time, partition_id, msg_offset) - 1) // 50 AS batch_no
FROM ${decoded_sensor_messages}
