-- The alert messages with a code and a proper window.
SELECT * FROM ${decoded_alert_messages} WHERE code IS NOT NULL AND window_start < window_end
