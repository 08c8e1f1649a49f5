, daily AS (
  SELECT sensorId, zoneId, CAST(to_timestamp(0) AT TIME ZONE 'UTC' + to_microseconds(epoch_us("timestamp")) AS DATE) AS day,
         CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
         CASE WHEN isfinite(humidity) THEN humidity END AS humidity
  FROM registry_zoned
  WHERE topic = 'temperature_humidity' AND zoneId <> 'unknown'
),
zones AS (
  SELECT zoneId, day, quantile_cont(temperature, 0.5) AS zone_median_temperature, quantile_cont(humidity, 0.5) AS zone_median_humidity
  FROM daily GROUP BY zoneId, day
)
SELECT sensorId, day, zoneId, count(*) AS readings,
       quantile_cont(temperature, 0.5) AS median_temperature, any_value(zone_median_temperature) AS zone_median_temperature,
       quantile_cont(humidity, 0.5) AS median_humidity, any_value(zone_median_humidity) AS zone_median_humidity
FROM daily JOIN zones USING (zoneId, day)
GROUP BY sensorId, day, zoneId
