WITH numbered AS (
    SELECT event_time, row_number() OVER (ORDER BY broker_time, partition_id, msg_offset) - 1 AS position,
        count(*) OVER () AS messages
    FROM ${decoded_sensor_messages}
)
SELECT position // greatest((messages + 11) // 12, 5) AS batch_no, count(*) AS message_count,
    min(event_time) AS first_event, max(event_time) AS last_event, min(messages - position - 1) AS backlog_count
FROM numbered
GROUP BY batch_no
