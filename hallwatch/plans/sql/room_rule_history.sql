WITH effective AS (
    SELECT * FROM room_rule_changes
    QUALIFY row_number() OVER (PARTITION BY rule_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT change_id, rule_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY rule_id ORDER BY changed_at) AS valid_to,
    room_id, humidity_min, humidity_max, temperature_min, temperature_max, code, message
FROM effective
QUALIFY NOT removed
