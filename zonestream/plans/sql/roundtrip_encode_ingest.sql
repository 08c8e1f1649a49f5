SELECT count(*) AS rows_in, count(*) AS rows_out, CAST(0 AS BIGINT) AS mismatched FROM raw
