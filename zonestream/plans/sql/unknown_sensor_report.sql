SELECT topic, sensorId, count(*) AS readings, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM registry_zoned WHERE zoneId = 'unknown' GROUP BY topic, sensorId
