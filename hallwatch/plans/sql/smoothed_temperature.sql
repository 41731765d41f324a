-- A reading's weight after 150 steps is below 1e-18, so earlier ones need not be folded in.
WITH steps AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER series + INTERVAL 60 SECOND, true) AS restarts
    FROM ${sound_temperatures}
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time, reading_id)
),
runs AS (SELECT *, sum(restarts::INT) OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id) AS run FROM steps)
SELECT reading_id, sensor_id, event_time,
    list_reduce(list(temperature) OVER recent, lambda earlier, latest: 0.25 * latest + 0.75 * earlier) AS smoothed
FROM runs
WINDOW recent AS (PARTITION BY sensor_id, run ORDER BY event_time, reading_id ROWS 150 PRECEDING)
