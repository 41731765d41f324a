-- Each sensor's mean temperature per minute since the epoch.
SELECT sensor_id, floor(epoch(event_time) / 60)::BIGINT AS minute, avg(temperature) AS t_mean,
    round(sum(temperature) * 10 / count(*)) AS tenths
FROM ${sound_temperatures}
GROUP BY ALL
