WITH fired AS (
    SELECT DISTINCT sensor_id, window_start, code::VARCHAR AS code
    FROM ${sensor_windows} JOIN alert_rules ON code IS NOT NULL AND ${rule_fires}
),
site AS (SELECT DISTINCT window_start, code, true AS site_fired FROM ${alert_match})
SELECT sensor_id, code, count(*) AS fired_windows, count(*) FILTER (site_fired IS NULL) AS masked_windows,
    min(window_start) FILTER (site_fired IS NULL) AS first_masked
FROM fired LEFT JOIN site USING (window_start, code)
GROUP BY sensor_id, code
HAVING masked_windows > 0
