SELECT sensorId, temperature, humidity, "timestamp", zoneId FROM registry_zoned WHERE topic = 'temperature_humidity'
