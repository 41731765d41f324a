SELECT batch_day,
    (row_number() OVER (
        PARTITION BY batch_day ORDER BY window_start NULLS FIRST, window_end NULLS FIRST, partition_id, msg_offset
    ))::INT AS list_position,
    count(*) OVER (PARTITION BY batch_day) AS batch_rows,
    window_start, window_end, t_avg, h_avg, code, message
FROM (SELECT *, broker_time::DATE AS batch_day FROM ${decoded_alert_messages})
QUALIFY list_position <= 20
