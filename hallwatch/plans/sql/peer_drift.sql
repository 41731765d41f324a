WITH means AS (SELECT * FROM ${minute_means} JOIN sensors USING (sensor_id)),
gaps AS (
    SELECT own.sensor_id, room_id, minute, any_value(own.t_mean) - avg(peer.t_mean) AS gap
    FROM means own JOIN means peer USING (room_id, minute)
    WHERE own.sensor_id <> peer.sensor_id
    GROUP BY ALL
)
SELECT sensor_id, to_timestamp(floor(minute / 60) * 3600) AS hour_start, room_id, count(*) AS minute_count,
    avg(gap) AS mean_gap, regr_slope(gap, minute - floor(minute / 60) * 60) * 60 AS drift_per_hour
FROM gaps
GROUP BY ALL
HAVING minute_count >= 10
