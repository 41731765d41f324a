-- Each sensor message with its decoded reading.
SELECT partition_id, msg_offset, broker_time, payload, body IS NOT NULL AS is_object,
    body ->> 'sensor_id' AS sensor_id,
    CASE WHEN json_type(body, 'timestamp') = 'VARCHAR' THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)
        WHEN json_type(body, 'timestamp') LIKE '%INT' THEN to_timestamp(try_cast(body ->> 'timestamp' AS BIGINT))
    END AS event_time,
    try_cast(replace((body -> 'temperature')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS temperature,
    try_cast(replace((body -> 'humidity')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS humidity
FROM (SELECT *, ${payload_object} AS body FROM sensor_messages)
