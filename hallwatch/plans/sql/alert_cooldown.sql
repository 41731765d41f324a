WITH RECURSIVE alerts AS MATERIALIZED (SELECT DISTINCT code, window_start FROM ${usable_alerts}),
notifying AS (
    SELECT code, min(window_start) AS window_start FROM alerts GROUP BY code
    UNION ALL
    SELECT code, min(alerts.window_start)
    FROM notifying JOIN alerts USING (code)
    WHERE alerts.window_start >= notifying.window_start + INTERVAL 900 SECOND
    GROUP BY code
)
SELECT notifying.code, notifying.window_start, count(*) - 1 AS suppressed_count
FROM alerts ASOF JOIN notifying ON alerts.code = notifying.code AND alerts.window_start >= notifying.window_start
GROUP BY ALL
