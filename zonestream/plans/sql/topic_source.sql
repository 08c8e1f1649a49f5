SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM sensor_messages WHERE topic = 'temperature_humidity'
