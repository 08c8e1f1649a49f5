SELECT sensorId, temperature, humidity, "timestamp", zoneId FROM zoned WHERE topic = 'temperature_humidity'
