-- uses: clean_rows, ingest_responses
SELECT block_height, block_timestamp_iso8601, keeper_address, instruction_type, transaction_id,
       CASE WHEN window_date IS NULL THEN 'stored' WHEN date_time IS NULL THEN 'inserted'
            ELSE 'matched' END AS origin
FROM clean_rows FULL JOIN ingest_responses
USING (block_height, block_timestamp_iso8601, keeper_address, instruction_type, transaction_id)
