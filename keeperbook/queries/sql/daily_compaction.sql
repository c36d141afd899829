SELECT try_cast(regexp_extract(source_file, '^raw/(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS window_date,
       block_height, block_timestamp_iso8601, keeper_address, instruction_type, transaction_id
FROM keeper_transactions
WHERE window_date IS NOT NULL
