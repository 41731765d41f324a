SELECT sensor_id, arrived_at::DATE AS arrival_day, model_name, count(*) AS reading_count,
    count(*) - count(event_time) AS no_time,
    count(*) FILTER (temperature IS NULL OR humidity IS NULL) AS no_measure,
    count(*) FILTER (isnan(temperature) OR isnan(humidity) OR abs(temperature) > 300 OR humidity < 0 OR humidity > 100)
        AS out_of_range,
    count(event_time) - count(DISTINCT event_time) AS repeat_count,
    count(*) FILTER (arrived_at > event_time + INTERVAL 10 SECOND) AS late_count
FROM readings LEFT JOIN sensors USING (sensor_id)
GROUP BY ALL
