-- uses: program_calls
SELECT date_time, block_height, transaction_id, fee_payer, data.base58 AS payload, accounts_count
FROM program_calls
WHERE success AND date_time >= DATE '2022-06-16' AND date_time < DATE '2022-06-23'
