SELECT topic, zoneId, count(*) AS readings, count(DISTINCT sensorId) AS sensors FROM zoned GROUP BY topic, zoneId
