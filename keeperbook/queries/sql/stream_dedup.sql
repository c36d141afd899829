-- uses: feed_rows
SELECT block_height, date_time, keeper_address, instruction_type, transaction_id FROM feed_rows
