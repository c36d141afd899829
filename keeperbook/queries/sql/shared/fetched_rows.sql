-- The keeper instructions of accepted responses, repeats included.
-- uses: verdicts, flatten_instructions, prefixes
SELECT response_id, window_start, window_end, block_height, block_timestamp_iso8601,
       fee_payer AS keeper_address, instruction_type, transaction_id,
       try_strptime(block_timestamp_iso8601, '%Y-%m-%dT%H:%M:%SZ') AS date_time
FROM flatten_instructions
JOIN verdicts USING (response_id)
JOIN prefixes ON prefix = left(payload, 5) AND is_keeper_type
WHERE program_id = 'TrackedPerpProgram7xQ4mV9sKd2Hn5' AND success AND block_height IS NOT NULL
  AND fee_payer IS NOT NULL AND transaction_id IS NOT NULL
  AND strftime(date_time, '%Y-%m-%dT%H:%M:%SZ') = block_timestamp_iso8601
  AND date_time >= window_start AND date_time < window_end
