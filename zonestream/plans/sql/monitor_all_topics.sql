, per_topic AS (
  SELECT topic, CAST(sum(CASE WHEN verdict = 'ok' THEN 1 ELSE 0 END) AS BIGINT) AS raw_rows,
         CAST(sum(CASE WHEN verdict <> 'ok' THEN 1 ELSE 0 END) AS BIGINT) AS quarantined_rows
  FROM verdicts GROUP BY topic
),
snapshots AS (
  SELECT topic, count(*) AS snapshot_rows
  FROM (SELECT DISTINCT topic, epoch_us("timestamp") // 60000000 AS minute, zoneId FROM zoned)
  GROUP BY topic
)
SELECT p.topic, p.raw_rows, p.quarantined_rows, s.snapshot_rows
FROM per_topic p JOIN snapshots s ON p.topic = s.topic
