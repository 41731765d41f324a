WITH alerts AS (SELECT code, window_start FROM ${usable_alerts}),
raises AS (FROM alerts EXCEPT SELECT code, window_start + INTERVAL 30 SECOND FROM alerts)
SELECT code, window_start, count(*) OVER recent AS raise_count, min(window_start) OVER recent AS first_raise
FROM raises
WINDOW recent AS (PARTITION BY code ORDER BY epoch_us(window_start) RANGE 600000000 PRECEDING)
QUALIFY raise_count >= 3
