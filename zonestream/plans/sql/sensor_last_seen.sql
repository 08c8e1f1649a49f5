SELECT sensorId, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS readings
FROM readings GROUP BY sensorId
