SELECT sensorId, temperature, humidity, "timestamp", zoneId FROM raw
