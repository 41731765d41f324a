SELECT file_id, line_no, code,
    CASE WHEN humidity_min IS NULL OR humidity_max IS NULL OR temperature_min IS NULL OR temperature_max IS NULL
            THEN 'null_bound'
        WHEN nullif(humidity_min, -999) > nullif(humidity_max, -999)
            OR nullif(temperature_min, -999) > nullif(temperature_max, -999) THEN 'inverted'
        WHEN [humidity_min, humidity_max, temperature_min, temperature_max] = [-999, -999, -999, -999] THEN 'always'
        WHEN code IS NULL THEN 'no_code'
        WHEN line_no > min(line_no) OVER twins THEN 'repeat'
        ELSE 'ok'
    END AS verdict
FROM ${accepted_rules}
WINDOW twins AS (PARTITION BY file_id, humidity_min, humidity_max, temperature_min, temperature_max, code)
