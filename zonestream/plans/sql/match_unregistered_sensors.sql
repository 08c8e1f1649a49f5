, stray AS (SELECT string_agg(chr(CAST(i AS INTEGER)), '') AS chars FROM range(1, 33) t(i)),
missing AS (
  SELECT sensorId, lower(trim(sensorId, chars)) AS plain, count(*) AS readings
  FROM readings, stray WHERE sensorId NOT IN (SELECT sensorId FROM registry) GROUP BY 1, 2
)
SELECT m.sensorId, z.sensorId AS registered_sensorId, z.zoneId, m.readings
FROM missing m, stray, registry z
WHERE m.plain = lower(trim(z.sensorId, chars)) AND m.plain <> '' AND z.zoneId IS NOT NULL
