-- A batch meets the windows that the batch before it closed, by the event times before that one.
WITH batches AS (
    SELECT floor(epoch(broker_time) / 3600) AS batch,
        max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS earlier,
        max(max(event_time)) OVER () AS latest
    FROM ${decoded_sensor_messages}
    GROUP BY batch
)
SELECT window_start, window_end, count(*) AS reading_count, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
FROM ${windowed_messages} JOIN batches ON batch = floor(epoch(broker_time) / 3600)
WHERE (earlier IS NULL OR window_end > earlier - INTERVAL 10 SECOND) AND window_end <= latest - INTERVAL 10 SECOND
GROUP BY window_start, window_end
