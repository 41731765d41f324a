SELECT window_start, window_end, code, t_avg, h_avg, message,
    count(*) OVER alert AS copy_count,
    min(broker_time) OVER alert AS first_published,
    max(broker_time) OVER alert AS last_published
FROM ${usable_alerts}
WINDOW alert AS (PARTITION BY window_start, window_end, code)
QUALIFY row_number() OVER (alert ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC) = 1
