SELECT sensorId, soilMoisture, "timestamp" FROM readings WHERE topic = 'soil_moisture'
