, finite AS (
  SELECT sensorId, epoch_us("timestamp") AS us, temperature, humidity FROM readings
  WHERE topic = 'temperature_humidity' AND isfinite(temperature) AND isfinite(humidity)
),
held AS (
  SELECT *, coalesce(lead(us) OVER (PARTITION BY sensorId ORDER BY us), (us // 3600000000 + 1) * 3600000000) AS until
  FROM (SELECT * FROM finite QUALIFY row_number() OVER (PARTITION BY sensorId, us ORDER BY temperature DESC, humidity DESC) = 1)
),
pieces AS (SELECT *, unnest(range(us // 3600000000, (until - 1) // 3600000000 + 1)) AS hour FROM held),
weighted AS (SELECT *, least(until, (hour + 1) * 3600000000) - greatest(us, hour * 3600000000) AS w FROM pieces),
counted AS (SELECT sensorId, us // 3600000000 AS hour, count(*) AS readings FROM finite GROUP BY 1, 2)
SELECT sensorId, to_timestamp(hour * 3600) AS window_start, to_timestamp(hour * 3600 + 3600) AS window_end,
       coalesce(any_value(readings), 0) AS readings,
       sum(temperature * w) / sum(w) AS avg_temperature, sum(humidity * w) / sum(w) AS avg_humidity
FROM weighted LEFT JOIN counted USING (sensorId, hour)
GROUP BY sensorId, hour
