WITH windowed AS ${windowed_messages}
SELECT window_start, window_end, ${mean_temperature} AS t_avg, ${mean_humidity} AS h_avg
FROM windowed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM windowed)
GROUP BY window_start, window_end
