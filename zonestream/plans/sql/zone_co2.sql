SELECT sensorId, co2Level, "timestamp", zoneId FROM zoned WHERE topic = 'co2'
