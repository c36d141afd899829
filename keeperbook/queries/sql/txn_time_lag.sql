-- uses: clean_rows
SELECT keeper_address, instruction_type, transaction_id, block_height, date_time,
       date_diff('second', lag(date_time) OVER (
           PARTITION BY instruction_type
           ORDER BY date_time, block_height, transaction_id, keeper_address
       ), date_time) AS seconds_since_last_txn
FROM clean_rows
