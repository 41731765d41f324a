-- The payload as JSON if it is one complete object.
CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END
