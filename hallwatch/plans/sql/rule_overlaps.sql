WITH regions AS (
    SELECT file_id, line_no,
        if(humidity_min = -999, -9000000000000000000, humidity_min) AS h0,
        if(humidity_max = -999, 9000000000000000000, humidity_max) AS h1,
        if(temperature_min = -999, -9000000000000000000, temperature_min) AS t0,
        if(temperature_max = -999, 9000000000000000000, temperature_max) AS t1
    FROM ${accepted_rules}
    WHERE h0 <= h1 AND t0 <= t1
)
SELECT a.file_id, a.line_no AS line_a, b.line_no AS line_b,
    CASE WHEN [a.h0, a.h1, a.t0, a.t1] = [b.h0, b.h1, b.t0, b.t1] THEN 'equal'
        WHEN a.h0 >= b.h0 AND a.h1 <= b.h1 AND a.t0 >= b.t0 AND a.t1 <= b.t1 THEN 'a_inside_b'
        WHEN b.h0 >= a.h0 AND b.h1 <= a.h1 AND b.t0 >= a.t0 AND b.t1 <= a.t1 THEN 'b_inside_a'
        ELSE 'partial'
    END AS overlap_kind
FROM regions a JOIN regions b ON a.file_id = b.file_id AND a.line_no < b.line_no
WHERE a.h0 <= b.h1 AND b.h0 <= a.h1 AND a.t0 <= b.t1 AND b.t0 <= a.t1
