WITH fields AS (
    SELECT broker_time, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM (SELECT broker_time, ${payload_object} AS body FROM sensor_messages)
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    field_name IN ('sensor_id', 'timestamp', 'temperature', 'humidity') AS in_schema,
    count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields
GROUP BY ALL
