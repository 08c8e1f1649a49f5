SELECT DISTINCT sensorId, zoneId FROM zoned
