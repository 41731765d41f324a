WITH messages AS ${capped_messages},
watermarks AS (
    SELECT batch_no, max(max(event_time)) OVER earlier - INTERVAL 10 SECOND AS watermark_time
    FROM messages
    GROUP BY batch_no
    WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT batch_no, count(*) AS message_count, min(event_time) AS first_event, max(event_time) AS last_event,
    watermark_time, count(*) FILTER (event_time < watermark_time) AS late_count
FROM messages JOIN watermarks USING (batch_no)
GROUP BY batch_no, watermark_time
