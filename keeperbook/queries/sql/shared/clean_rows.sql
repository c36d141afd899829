-- The distinct rows that can be rewarded, each with the time of its first load.
-- uses: timed_transactions
SELECT block_height, block_timestamp_iso8601, keeper_address, instruction_type, transaction_id,
       date_time, date_time::DATE AS activity_date, min(loaded_at) AS loaded_at
FROM timed_transactions
WHERE block_height IS NOT NULL AND date_time IS NOT NULL AND keeper_address IS NOT NULL
  AND transaction_id IS NOT NULL
GROUP BY ALL
