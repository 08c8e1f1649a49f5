SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM (SELECT * FROM sensor_messages UNION ALL
      SELECT * FROM redelivered_messages r
      WHERE NOT EXISTS (SELECT 1 FROM sensor_messages s
                        WHERE s.topic = r.topic AND s."partition" = r."partition" AND s."offset" = r."offset"))
