SELECT r.sensorId, r.temperature, r.humidity, r."timestamp", coalesce(z.zoneId, 'unknown') AS zoneId,
       r.zoneId AS previous_zoneId
FROM raw r LEFT JOIN registry z ON r.sensorId = z.sensorId
