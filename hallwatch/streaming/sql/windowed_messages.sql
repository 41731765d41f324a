-- Each decoded sensor message once per window.
SELECT *, window_start + INTERVAL 60 SECOND AS window_end
FROM (SELECT *, ${window_starts} AS window_start FROM ${decoded_sensor_messages} WHERE event_time IS NOT NULL)
