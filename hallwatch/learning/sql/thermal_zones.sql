WITH RECURSIVE cells AS (SELECT * FROM ${minute_means} JOIN sensors USING (sensor_id)),
links AS MATERIALIZED (
    SELECT a.sensor_id, b.sensor_id AS peer
    FROM cells a JOIN cells b USING (floor_id, minute)
    GROUP BY a.sensor_id, b.sensor_id
    HAVING count(*) >= 5 AND 2 * count(*) FILTER (abs(a.tenths - b.tenths) <= 5) >= count(*)
),
reach AS (
    SELECT sensor_id AS origin, sensor_id FROM sensors
    UNION
    SELECT origin, peer FROM reach JOIN links USING (sensor_id)
)
SELECT sensor_id, min(origin) AS zone_id, count(*) AS zone_size FROM reach GROUP BY sensor_id
