SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // 60000000) * 60 + 60) AS window_end,
       zoneId, avg(soilMoisture) AS avg_soilMoisture
FROM zoned WHERE topic = 'soil_moisture' GROUP BY 1, 2, 3
