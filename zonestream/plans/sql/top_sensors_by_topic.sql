, counts AS (SELECT topic, sensorId, count(*) AS readings FROM readings GROUP BY topic, sensorId),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY readings DESC, encode(sensorId)) AS rank,
         readings / sum(readings) OVER (PARTITION BY topic) AS share
  FROM counts
)
SELECT topic, CAST(rank AS INTEGER) AS rank, sensorId, readings, share FROM ranked WHERE rank <= 10
