WITH windows AS ${sensor_windows},
averages AS (
    SELECT sensor_id, 'temperature' AS measure, t_avg AS average FROM windows WHERE NOT isnan(t_avg)
    UNION ALL
    SELECT sensor_id, 'humidity', h_avg FROM windows WHERE NOT isnan(h_avg)
),
thresholds AS (
    SELECT 'temperature' AS measure, unnest(range(25, 46))::INT AS threshold
    UNION ALL
    SELECT 'humidity', unnest(range(15, 86))::INT
)
SELECT measure, threshold,
    count(*) FILTER (average >= threshold) AS windows_above,
    count(*) FILTER (average <= threshold) AS windows_below,
    count(DISTINCT sensor_id) FILTER (average >= threshold) AS sensors_above,
    count(DISTINCT sensor_id) FILTER (average <= threshold) AS sensors_below
FROM thresholds LEFT JOIN averages USING (measure)
GROUP BY measure, threshold
