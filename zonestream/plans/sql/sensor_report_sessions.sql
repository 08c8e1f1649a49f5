, th AS (SELECT sensorId, "timestamp" FROM readings WHERE topic = 'temperature_humidity'),
times AS (SELECT sensorId, "timestamp", count(*) AS n FROM th GROUP BY 1, 2),
marked AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 600000000
                 THEN 1 ELSE 0 END AS is_start
  FROM times WINDOW w AS (PARTITION BY sensorId ORDER BY "timestamp")
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY sensorId ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT sensorId, min("timestamp") AS session_start,
       to_timestamp((epoch_us(max("timestamp")) + 600000000) / 1e6) AS session_end, CAST(sum(n) AS BIGINT) AS readings
FROM numbered GROUP BY sensorId, session
