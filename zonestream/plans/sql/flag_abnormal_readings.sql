, history AS (
  SELECT sensorId, CASE WHEN isfinite(temperature) THEN temperature END AS t, CASE WHEN isfinite(humidity) THEN humidity END AS h FROM raw
),
quartiles AS (
  SELECT sensorId, grouping(sensorId) = 1 AS everyone, count(t) AS nt, count(h) AS nh,
         quantile_cont(t, 0.25) AS t1, quantile_cont(t, 0.75) AS t3, quantile_cont(h, 0.25) AS h1, quantile_cont(h, 0.75) AS h3
  FROM history GROUP BY GROUPING SETS ((sensorId), ())
),
ranged AS (
  SELECT r.sensorId, r.temperature, r.humidity, r."timestamp",
         CASE WHEN s.nt >= 20 THEN s.t1 - 3 * (s.t3 - s.t1) ELSE e.t1 - 3 * (e.t3 - e.t1) END AS low_temperature,
         CASE WHEN s.nt >= 20 THEN s.t3 + 3 * (s.t3 - s.t1) ELSE e.t3 + 3 * (e.t3 - e.t1) END AS high_temperature,
         CASE WHEN s.nh >= 20 THEN s.h1 - 3 * (s.h3 - s.h1) ELSE e.h1 - 3 * (e.h3 - e.h1) END AS low_humidity,
         CASE WHEN s.nh >= 20 THEN s.h3 + 3 * (s.h3 - s.h1) ELSE e.h3 + 3 * (e.h3 - e.h1) END AS high_humidity
  FROM readings r JOIN quartiles e ON e.everyone LEFT JOIN quartiles s ON s.sensorId = r.sensorId AND NOT s.everyone
  WHERE topic = 'temperature_humidity'
)
SELECT * FROM ranged
WHERE NOT isfinite(temperature) OR NOT isfinite(humidity)
   OR temperature < low_temperature OR temperature > high_temperature OR humidity < low_humidity OR humidity > high_humidity
