, cs AS (SELECT topic, "timestamp", coalesce(co2Level, soilMoisture) AS v FROM readings
         WHERE topic IN ('co2', 'soil_moisture')),
sized AS (SELECT cs.*, m FROM cs, (VALUES (CAST(60 AS BIGINT)), (CAST(7 AS BIGINT))) AS l(m))
SELECT topic, CAST(m AS INTEGER) AS window_minutes,
       to_timestamp((epoch_us("timestamp") // (m * 60000000)) * m * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // (m * 60000000)) * m * 60 + m * 60) AS window_end,
       count(*) AS readings, avg(v) AS mean_value
FROM sized GROUP BY 1, 2, 3, 4
