SELECT partition_id, msg_offset, window_start, alerts.code,
    CASE WHEN count(rules.code) = 0 THEN 'unknown_code'
        WHEN NOT bool_or(${rule_fires}) THEN 'outside_band'
        WHEN NOT bool_or(${rule_fires} AND alerts.message IS NOT DISTINCT FROM rules.message) THEN 'other_message'
    END AS finding
FROM ${usable_alerts} alerts LEFT JOIN alert_rules rules ON alerts.code = rules.code::VARCHAR
GROUP BY partition_id, msg_offset, window_start, alerts.code
HAVING finding IS NOT NULL
