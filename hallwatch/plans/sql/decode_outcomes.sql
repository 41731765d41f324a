SELECT date_trunc('hour', broker_time) AS hour_start, partition_id, coalesce(reason, 'good') AS outcome,
    count(*) AS message_count, coalesce(sum(strlen(sensor_messages.payload)), 0)::BIGINT AS payload_bytes
FROM sensor_messages LEFT JOIN ${quarantine_messages} USING (partition_id, msg_offset)
GROUP BY ALL
