SELECT sensorId, co2Level, "timestamp" FROM readings WHERE topic = 'co2'
