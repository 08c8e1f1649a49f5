, records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM sensor_messages),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records
)
SELECT m.topic, m."partition", m."offset", m."timestamp",
       (epoch_us(p.prior_max) - epoch_us(p."timestamp")) // 1000 AS lag_ms
FROM sensor_messages m
JOIN prior p ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" = p."offset"
WHERE epoch_us(p.prior_max) - epoch_us(p."timestamp") > 60000000
