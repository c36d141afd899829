-- The tracked program's rows of the feed, with their type and valid time where they have them.
-- uses: prefixes
SELECT * EXCLUDE (parsed),
       CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = block_timestamp_iso8601
            THEN parsed END AS date_time
FROM (
    SELECT *, txn.signature AS transaction_id, txn.fee_payer AS fee_payer, txn.success AS success,
           left(data.base58, 5) AS prefix, block.height AS block_height,
           block.timestamp.iso8601 AS block_timestamp_iso8601,
           try_strptime(block.timestamp.iso8601, '%Y-%m-%dT%H:%M:%SZ') AS parsed
    FROM chain_instructions
    WHERE program.id = 'TrackedPerpProgram7xQ4mV9sKd2Hn5'
) LEFT JOIN prefixes USING (prefix)
