SELECT sensorId, count(*) AS copies,
       count(DISTINCT zoneId) + max(CASE WHEN zoneId IS NULL THEN 1 ELSE 0 END) AS zones
FROM sensor_zones GROUP BY sensorId HAVING count(*) > 1
