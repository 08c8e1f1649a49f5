SELECT sensorId, zoneId, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us("timestamp") // 3600000000) * 3600 + 3600) AS window_end, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity, avg(humidity) AS avg_humidity
FROM raw
WHERE epoch_us("timestamp") // 86400000000 < (SELECT max(epoch_us("timestamp")) // 86400000000 - 2 FROM raw)
GROUP BY 1, 2, 3, 4
