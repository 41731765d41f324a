-- Each alert message with its decoded alert.
SELECT partition_id, msg_offset, broker_time,
    CASE WHEN json_type(body, '$.window.start') = 'VARCHAR' THEN try_cast(body ->> '$.window.start' AS TIMESTAMPTZ)
        ELSE to_timestamp(try_cast(body ->> '$.window.start' AS BIGINT))
    END AS window_start,
    CASE WHEN json_type(body, '$.window.end') = 'VARCHAR' THEN try_cast(body ->> '$.window.end' AS TIMESTAMPTZ)
        ELSE to_timestamp(try_cast(body ->> '$.window.end' AS BIGINT))
    END AS window_end,
    try_cast(replace((body -> 't_avg')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS t_avg,
    try_cast(replace((body -> 'h_avg')::VARCHAR, '"NaN"', 'NaN') AS DOUBLE) AS h_avg,
    body ->> 'code' AS code,
    body ->> 'message' AS message
FROM (SELECT *, ${payload_object} AS body FROM alert_messages)
