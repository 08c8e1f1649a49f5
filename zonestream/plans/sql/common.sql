-- Shared definitions of the reference SQL: verdicts, ok readings of every topic,
-- default zones and registry zones, over views named after the tables.
msg AS (
  SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
         decode(value) AS payload
  FROM sensor_messages
),
judged AS (
  SELECT *, string_split(payload, ',') AS parts,
         CASE topic WHEN 'temperature_humidity' THEN 3 WHEN 'co2' THEN 2 WHEN 'soil_moisture' THEN 2 END AS need
  FROM msg
),
verdicts AS (
  SELECT *,
         CASE
           WHEN need IS NULL THEN 'unknown_topic'
           WHEN payload IS NULL THEN 'null_payload'
           WHEN len(parts) < need THEN 'missing_field'
           WHEN NOT regexp_full_match(parts[2], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*')
             OR (need = 3 AND NOT regexp_full_match(parts[3], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))
             THEN 'bad_number'
           ELSE 'ok'
         END AS verdict
  FROM judged
),
numbers AS (
  SELECT *,
         CAST(regexp_replace(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) AS field2,
         CASE WHEN need = 3
              THEN CAST(regexp_replace(regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)
         END AS field3
  FROM verdicts
  WHERE verdict = 'ok'
),
readings AS (
  SELECT topic, "partition", "offset", "timestamp", parts[1] AS sensorId,
         CASE WHEN topic = 'temperature_humidity' THEN field2 END AS temperature,
         CASE WHEN topic = 'temperature_humidity' THEN field3 END AS humidity,
         CASE WHEN topic = 'co2' THEN field2 END AS co2Level,
         CASE WHEN topic = 'soil_moisture' THEN field2 END AS soilMoisture
  FROM numbers
),
zoned AS (
  SELECT *,
         CASE WHEN sensorId IN ('sensor1', 'sensor2', 'sensor3') THEN 'zona1'
              WHEN sensorId IN ('sensor4', 'sensor5', 'sensor6') THEN 'zone2'
              WHEN sensorId IN ('sensor7', 'sensor8', 'sensor9') THEN 'zone3'
              ELSE 'unknown' END AS zoneId
  FROM readings
),
registry AS (
  SELECT DISTINCT sensorId, zoneId FROM sensor_zones
),
registry_zoned AS (
  SELECT r.*, coalesce(z.zoneId, 'unknown') AS zoneId
  FROM readings r LEFT JOIN registry z ON r.sensorId = z.sensorId
),
raw AS (
  SELECT sensorId, temperature, humidity, "timestamp", zoneId FROM raw_temperature_humidity_zone
)
