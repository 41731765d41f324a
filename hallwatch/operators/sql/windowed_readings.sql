-- Each archived reading once per window.
SELECT *, ${window_starts} AS window_start FROM readings WHERE event_time IS NOT NULL
