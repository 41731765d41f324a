SELECT sensor_id, 'unregistered' AS finding, count(*) AS reading_count,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM readings ANTI JOIN sensors USING (sensor_id)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
UNION ALL
SELECT sensor_id, 'silent', 0, NULL, NULL FROM sensors ANTI JOIN readings USING (sensor_id)
