, flagged AS (
  SELECT topic, sensorId,
         coalesce(isnan(temperature), false) OR coalesce(isnan(humidity), false)
           OR coalesce(isnan(co2Level), false) OR coalesce(isnan(soilMoisture), false) AS has_nan,
         coalesce(isinf(temperature), false) OR coalesce(isinf(humidity), false)
           OR coalesce(isinf(co2Level), false) OR coalesce(isinf(soilMoisture), false) AS has_inf
  FROM readings
)
SELECT topic, sensorId, CAST(sum(CASE WHEN has_nan THEN 1 ELSE 0 END) AS BIGINT) AS nan_readings,
       CAST(sum(CASE WHEN has_inf THEN 1 ELSE 0 END) AS BIGINT) AS infinite_readings
FROM flagged GROUP BY topic, sensorId
HAVING CAST(sum(CASE WHEN has_nan THEN 1 ELSE 0 END) AS BIGINT) > 0 OR CAST(sum(CASE WHEN has_inf THEN 1 ELSE 0 END) AS BIGINT) > 0
