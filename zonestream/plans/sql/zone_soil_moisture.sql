SELECT sensorId, soilMoisture, "timestamp", zoneId FROM zoned WHERE topic = 'soil_moisture'
