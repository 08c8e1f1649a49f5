, times AS (SELECT DISTINCT sensorId, "timestamp" FROM readings WHERE topic = 'temperature_humidity'),
paired AS (
  SELECT sensorId, lag("timestamp") OVER (PARTITION BY sensorId ORDER BY "timestamp") AS silence_start,
         "timestamp" AS silence_end
  FROM times
)
SELECT sensorId, silence_start, silence_end, (epoch_us(silence_end) - epoch_us(silence_start)) // 1000 AS silence_ms
FROM paired
WHERE silence_start IS NOT NULL AND epoch_us(silence_end) - epoch_us(silence_start) >= 600000000
