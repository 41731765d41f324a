-- The attributed readings with two possible measures.
SELECT * FROM ${sound_temperatures} WHERE NOT isnan(humidity) AND humidity BETWEEN 0 AND 100
