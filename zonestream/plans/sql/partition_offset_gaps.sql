SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS rows,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM (SELECT * FROM sensor_messages UNION ALL SELECT * FROM redelivered_messages)
GROUP BY topic, "partition"
