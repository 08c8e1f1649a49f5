, th AS (
  SELECT sensorId,
         CASE WHEN isfinite(temperature) THEN temperature END AS t,
         CASE WHEN isfinite(humidity) THEN humidity END AS h
  FROM readings WHERE topic = 'temperature_humidity'
)
SELECT sensorId, count(*) AS readings, avg(t) AS mean_temperature, stddev_samp(t) AS stddev_temperature,
       avg(h) AS mean_humidity, stddev_samp(h) AS stddev_humidity
FROM th GROUP BY sensorId
