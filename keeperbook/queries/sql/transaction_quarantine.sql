-- uses: timed_transactions
SELECT * EXCLUDE (loaded_at, date_time),
       CASE WHEN block_height IS NULL THEN 'no_height'
            WHEN block_timestamp_iso8601 IS NULL THEN 'no_time'
            WHEN date_time IS NULL THEN 'bad_time'
            WHEN keeper_address IS NULL THEN 'no_keeper'
            WHEN transaction_id IS NULL THEN 'no_transaction_id' END AS reason
FROM timed_transactions
WHERE reason IS NOT NULL
