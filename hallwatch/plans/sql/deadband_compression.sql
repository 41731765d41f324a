WITH hours AS (
    SELECT sensor_id,
        list(
            [{'reading_id': reading_id, 'event_time': event_time, 'temperature': temperature, 'covered_count': 1::BIGINT}]
            ORDER BY event_time, reading_id
        ) AS steps
    FROM ${sound_temperatures}
    GROUP BY sensor_id, date_trunc('hour', event_time)
),
thinned AS (
    SELECT sensor_id,
        unnest(list_reduce(steps, lambda kept, step: if(
            abs(step[1].temperature - kept[-1].temperature) > 0.5,
            kept || step,
            kept[:-2] || [struct_update(kept[-1], covered_count := kept[-1].covered_count + 1)]
        ))) AS kept
    FROM hours
)
SELECT kept.reading_id, sensor_id, kept.event_time, kept.temperature, kept.covered_count FROM thinned
