SELECT sensorId, to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // 60000000) * 60 + 60) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM readings WHERE topic = 'temperature_humidity' GROUP BY 1, 2, 3
