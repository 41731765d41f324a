WITH messages AS (
    SELECT 'sensors' AS topic, * FROM sensor_messages UNION ALL SELECT 'alerts', * FROM alert_messages
)
SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count, lag(broker_time) OVER log AS time_before, broker_time AS time_after
FROM messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
