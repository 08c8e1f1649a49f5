SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM (SELECT DISTINCT * FROM sensor_messages)
