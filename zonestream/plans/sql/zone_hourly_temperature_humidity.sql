SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us("timestamp") // 3600000000) * 3600 + 3600) AS window_end,
       zoneId, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM zoned WHERE topic = 'temperature_humidity' GROUP BY 1, 2, 3
