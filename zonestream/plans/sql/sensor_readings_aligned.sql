, climate AS (
  SELECT sensorId, "timestamp" AS climate_time, temperature, humidity FROM readings WHERE topic = 'temperature_humidity'
  QUALIFY row_number() OVER (PARTITION BY sensorId, "timestamp" ORDER BY temperature DESC, humidity DESC) = 1
),
soil AS (
  SELECT sensorId, "timestamp" AS soil_time, max(soilMoisture) AS soilMoisture FROM readings WHERE topic = 'soil_moisture'
  GROUP BY sensorId, "timestamp"
)
SELECT r.sensorId, r."timestamp", r.co2Level, c.temperature, c.humidity, c.climate_time, s.soilMoisture, s.soil_time
FROM (SELECT * FROM readings WHERE topic = 'co2') r
ASOF LEFT JOIN climate c ON r.sensorId = c.sensorId AND r."timestamp" >= c.climate_time
ASOF LEFT JOIN soil s ON r.sensorId = s.sensorId AND r."timestamp" >= s.soil_time
