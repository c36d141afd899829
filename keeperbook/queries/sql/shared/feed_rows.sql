-- The distinct keeper rows of the feed.
-- uses: program_calls
SELECT DISTINCT block_height, block_timestamp_iso8601, fee_payer AS keeper_address,
                instruction_type, transaction_id, date_time
FROM program_calls
WHERE success AND is_keeper_type AND block_height IS NOT NULL AND date_time IS NOT NULL
  AND fee_payer IS NOT NULL AND transaction_id IS NOT NULL
