SELECT zoneId, DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
       count(DISTINCT sensorId) AS sensors, count(*) AS readings
FROM registry_zoned GROUP BY 1, 2
