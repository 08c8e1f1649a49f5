SELECT zoneId, DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
       count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity, avg(humidity) AS avg_humidity
FROM raw GROUP BY 1, 2
