WITH lines AS (
    SELECT file_id, line_no, if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS line
    FROM rule_file_lines
    WHERE line_no <> 1
),
judged AS (
    SELECT file_id, line_no,
        regexp_full_match(line, '((-?[0-9]{1,18})?,){6}([^,"]*|"([^"]|"")*")') AS accepted,
        if(accepted, string_split(line, ','), NULL) AS cells,
        array_to_string(cells[7:], ',') AS last_cell
    FROM lines
    WHERE line <> ''
)
SELECT file_id, line_no, accepted, try_cast(cells[1] AS BIGINT) AS rule_id,
    try_cast(cells[2] AS BIGINT) AS humidity_min, try_cast(cells[3] AS BIGINT) AS humidity_max,
    try_cast(cells[4] AS BIGINT) AS temperature_min, try_cast(cells[5] AS BIGINT) AS temperature_max,
    try_cast(cells[6] AS BIGINT) AS code,
    nullif(if(starts_with(last_cell, '"'), replace(last_cell[2:-2], '""', '"'), last_cell), '') AS message
FROM judged
