WITH alerts AS (
    SELECT code, window_start, count(*) AS messages, (epoch_us(min(broker_time)) - epoch_us(window_end)) / 1e6 AS delay
    FROM ${usable_alerts}
    GROUP BY code, window_start, window_end
)
SELECT window_start::DATE AS alert_day, code, count(*) AS alert_count, sum(messages)::BIGINT AS message_count,
    median(delay) AS median_delay, max(delay) AS max_delay
FROM alerts
GROUP BY ALL
