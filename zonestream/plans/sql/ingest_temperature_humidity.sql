SELECT sensorId, temperature, humidity, "timestamp" FROM readings WHERE topic = 'temperature_humidity'
