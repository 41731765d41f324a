-- concat skips nulls, which leaves null fields out.
SELECT window_start, code,
    concat(
        '{"window":{"start":"', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
        '","end":"', strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z'), '"}',
        ',"t_avg":' || if(isnan(t_avg), '"NaN"', printf('%.1f', t_avg)),
        ',"h_avg":' || if(isnan(h_avg), '"NaN"', printf('%.1f', h_avg)),
        ',"code":"' || code || '"',
        ',"message":' || to_json(message)::VARCHAR,
        '}'
    ) AS payload
FROM ${alert_match}
