SELECT {'sensorId': sensorId, 'co2Level': co2Level, 'timestamp': "timestamp"} AS reading, zoneId
FROM zoned WHERE topic = 'co2'
