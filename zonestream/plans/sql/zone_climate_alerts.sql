, measured AS (
  SELECT zoneId, epoch_us("timestamp") // 60000000 AS minute, unnest(['temperature', 'co2Level', 'soilMoisture']) AS measure,
         unnest([temperature, co2Level, soilMoisture]) AS v
  FROM registry_zoned WHERE zoneId <> 'unknown'
),
means AS (SELECT zoneId, measure, minute, avg(v) AS mean FROM measured WHERE v IS NOT NULL GROUP BY ALL HAVING NOT isnan(avg(v))),
compared AS (
  SELECT *, lead(minute) OVER series AS following, row_number() OVER series AS place,
         CASE measure WHEN 'temperature' THEN mean < 9.999999 OR mean > 30.000001
                      WHEN 'co2Level' THEN mean > 1000.000001 ELSE mean < 19.999999 END AS outside
  FROM means WINDOW series AS (PARTITION BY zoneId, measure ORDER BY minute)
),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY zoneId, measure ORDER BY minute) AS run FROM compared WHERE outside
)
SELECT zoneId, measure, to_timestamp(min(minute) * 60) AS started,
       to_timestamp(CASE WHEN count(following) = count(*) THEN max(following) END * 60) AS ended,
       count(*) AS windows, min(mean) AS min_mean, max(mean) AS max_mean
FROM runs GROUP BY zoneId, measure, run HAVING count(*) >= 3
