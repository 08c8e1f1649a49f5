SELECT topic, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us("timestamp") // 3600000000) * 3600 + 3600) AS window_end,
       count(*) AS records, CAST(sum(CASE WHEN verdict = 'ok' THEN 1 ELSE 0 END) AS BIGINT) AS ok_records
FROM verdicts
WHERE verdict <> 'null_payload' AND starts_with(parts[1], 'sensor-defective-')
GROUP BY 1, 2, 3
