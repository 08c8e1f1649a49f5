, last_ok AS (SELECT sensorId, max("timestamp") AS last_seen FROM readings GROUP BY sensorId),
registered AS (SELECT DISTINCT sensorId, zoneId FROM sensor_zones WHERE zoneId IS NOT NULL)
SELECT r.sensorId, r.zoneId, l.last_seen
FROM registered r LEFT JOIN last_ok l ON r.sensorId = l.sensorId
WHERE l.last_seen IS NULL
   OR epoch_us(l.last_seen) < (SELECT epoch_us(max("timestamp")) FROM readings) - 86400000000
