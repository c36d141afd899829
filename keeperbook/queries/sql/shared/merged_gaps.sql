-- The gaps once the refetched rows are merged into the history.
-- uses: transactions_merge
SELECT *, date_time::DATE AS gap_date, date_diff('second', lag(date_time) OVER (
           PARTITION BY instruction_type
           ORDER BY date_time, block_height, transaction_id, keeper_address
       ), date_time) AS gap
FROM (
    SELECT *, strptime(block_timestamp_iso8601, '%Y-%m-%dT%H:%M:%SZ') AS date_time
    FROM transactions_merge
)
