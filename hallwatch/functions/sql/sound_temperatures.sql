-- The attributed readings with a possible temperature.
SELECT * FROM readings
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -300 AND 300
