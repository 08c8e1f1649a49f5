, stored AS (
  SELECT sensorId, zoneId AS stored_zoneId, count(*) AS readings,
         min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM raw GROUP BY sensorId, zoneId
)
SELECT s.sensorId, s.stored_zoneId, coalesce(z.zoneId, 'unknown') AS registry_zoneId,
       s.readings, s.first_seen, s.last_seen
FROM stored s LEFT JOIN registry z ON s.sensorId = z.sensorId
WHERE s.stored_zoneId <> coalesce(z.zoneId, 'unknown')
