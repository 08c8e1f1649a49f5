, history AS (
  SELECT sensorId, "timestamp", max({'temperature': temperature, 'humidity': humidity, 'zoneId': zoneId}) AS v
  FROM raw GROUP BY sensorId, "timestamp"
),
live AS (
  SELECT sensorId, "timestamp", max({'temperature': temperature, 'humidity': humidity, 'zoneId': zoneId}) AS v
  FROM registry_zoned WHERE topic = 'temperature_humidity' GROUP BY sensorId, "timestamp"
),
merged AS (
  SELECT * FROM live
  UNION ALL
  SELECT * FROM history h
  WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.sensorId = h.sensorId AND l."timestamp" = h."timestamp")
)
SELECT sensorId, v.temperature AS temperature, v.humidity AS humidity, "timestamp", v.zoneId AS zoneId FROM merged
