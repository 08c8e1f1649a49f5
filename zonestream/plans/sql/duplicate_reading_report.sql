SELECT topic, decode(value) AS payload, "timestamp", count(DISTINCT "offset") AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT DISTINCT * FROM sensor_messages)
GROUP BY topic, key, value, "timestamp"
HAVING count(DISTINCT "offset") >= 2
