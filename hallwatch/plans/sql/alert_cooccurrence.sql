WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS windows
    FROM (SELECT DISTINCT window_start, window_end, code FROM ${usable_alerts})
)
SELECT a.code AS code_a, b.code AS code_b, a.windows AS windows_a, b.windows AS windows_b, count(*) AS windows_both,
    count(*) / (a.windows + b.windows - count(*)) AS jaccard
FROM members a JOIN members b USING (window_start, window_end)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.windows, b.windows
