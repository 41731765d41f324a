SELECT partition_id, msg_offset,
    CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
        WHEN NOT is_object THEN 'not_object'
        WHEN sensor_id IS NULL THEN 'no_sensor_id'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN temperature IS NULL AND humidity IS NULL THEN 'no_measure'
        WHEN isnan(temperature) OR isnan(humidity) OR abs(temperature) > 300 OR humidity < 0 OR humidity > 100
            THEN 'out_of_range'
    END AS reason,
    payload
FROM ${decoded_sensor_messages}
WHERE reason IS NOT NULL
