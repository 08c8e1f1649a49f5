, both_weeks AS (
  SELECT zoneId, "timestamp", temperature, true AS live FROM registry_zoned WHERE topic = 'temperature_humidity'
  UNION ALL
  SELECT zoneId, "timestamp", temperature, false AS live FROM raw
),
compared AS (
  SELECT zoneId, CAST((epoch_us("timestamp") // 3600000000) % 24 AS INTEGER) AS hour_of_day,
         avg(CASE WHEN live THEN temperature END) AS live_avg,
         avg(CASE WHEN NOT live THEN temperature END) AS history_avg
  FROM both_weeks GROUP BY 1, 2
)
SELECT zoneId, hour_of_day, live_avg, history_avg, live_avg - history_avg AS delta FROM compared
