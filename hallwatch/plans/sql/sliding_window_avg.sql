SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS reading_count,
    ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
FROM ${windowed_readings}
GROUP BY window_start
