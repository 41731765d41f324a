SELECT rule_id, change_id, changed_at, room_id, humidity_min, humidity_max, temperature_min, temperature_max, code, message
FROM room_rule_changes
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT removed
