WITH marked AS (
    SELECT *, coalesce(window_start > max(window_end) OVER earlier, true) AS opens
    FROM ${usable_alerts}
    WINDOW earlier AS (PARTITION BY code ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
    SELECT *, max(window_start) FILTER (opens) OVER (PARTITION BY code ORDER BY window_start) AS episode_start
    FROM marked
)
SELECT code, episode_start, max(window_end) AS episode_end,
    count(DISTINCT (window_start, window_end)) AS window_count, count(*) AS message_count,
    min(t_avg) FILTER (NOT isnan(t_avg)) AS t_min, max(t_avg) FILTER (NOT isnan(t_avg)) AS t_max
FROM numbered
GROUP BY code, episode_start
