, th AS (SELECT * FROM zoned WHERE topic = 'temperature_humidity'),
slots AS (
  SELECT zoneId, temperature, epoch_us("timestamp") // 300000000 - k AS slot
  FROM th, (VALUES (0), (1)) AS s(k)
)
SELECT to_timestamp(slot * 300) AS window_start, to_timestamp(slot * 300 + 600) AS window_end, zoneId,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM slots GROUP BY slot, zoneId
