WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, partition_id, msg_offset) AS step
    FROM ${decoded_sensor_messages}
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature BETWEEN -300 AND 300
),
states AS (
    SELECT *, max(if(temperature >= 40, step, 0)) OVER past > max(if(temperature <= 38, step, 0)) OVER past AS is_on
    FROM numbered
    WINDOW past AS (PARTITION BY sensor_id ORDER BY step)
),
edges AS (
    SELECT *, is_on AND NOT lag(is_on, 1, false) OVER (PARTITION BY sensor_id ORDER BY step) AS raises FROM states
),
cycles AS (SELECT *, (sum(raises::INT) OVER (PARTITION BY sensor_id ORDER BY step))::BIGINT AS alarm_no FROM edges)
SELECT sensor_id, alarm_no, min(event_time) AS raised_at, min(event_time) FILTER (NOT is_on) AS cleared_at,
    count(*) FILTER (is_on) AS reading_count, max(temperature) FILTER (is_on) AS peak_temperature
FROM cycles
WHERE alarm_no > 0
GROUP BY sensor_id, alarm_no
