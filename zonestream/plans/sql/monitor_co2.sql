SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // 60000000) * 60 + 60) AS window_end,
       zoneId, avg(co2Level) AS avg_co2Level
FROM zoned WHERE topic = 'co2' GROUP BY 1, 2, 3
