, records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM sensor_messages),
read_by AS (
  SELECT r.topic, r."partition", r."offset", r."timestamp", min(b.batchTime) AS batch_time
  FROM records r
  JOIN ingest_batches b ON b.topic = r.topic AND b."partition" = r."partition" AND b.lastOffset >= r."offset"
  GROUP BY ALL
),
lags AS (SELECT batch_time, topic, (epoch_us(batch_time) - epoch_us("timestamp")) / 1e6 AS lag FROM read_by)
SELECT batch_time, topic, count(*) AS records, avg(lag) AS avg_lag_seconds,
       quantile_cont(lag, 0.5) AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM lags
GROUP BY batch_time, topic
