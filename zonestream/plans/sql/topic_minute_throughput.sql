SELECT topic, to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // 60000000) * 60 + 60) AS window_end,
       count(*) AS records, CAST(sum(CASE WHEN verdict <> 'ok' THEN 1 ELSE 0 END) AS BIGINT) AS invalid,
       count(DISTINCT ("partition", "offset")) AS distinct_offsets
FROM verdicts GROUP BY 1, 2, 3
