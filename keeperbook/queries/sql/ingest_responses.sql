-- uses: fetched_rows
SELECT block_height, block_timestamp_iso8601, keeper_address, instruction_type, transaction_id,
       min(window_start)::DATE AS window_date
FROM fetched_rows
GROUP BY ALL
