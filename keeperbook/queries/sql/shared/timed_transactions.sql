-- Every stored row, with date_time where its time text is valid.
SELECT * EXCLUDE (parsed) REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at),
       CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = block_timestamp_iso8601
            THEN parsed END AS date_time
FROM (
    SELECT *, try_strptime(block_timestamp_iso8601, '%Y-%m-%dT%H:%M:%SZ') AS parsed
    FROM keeper_transactions
)
