-- uses: program_calls
WITH calls AS (
    SELECT * FROM program_calls
    WHERE success AND transaction_id IS NOT NULL AND fee_payer IS NOT NULL AND date_time IS NOT NULL
)
SELECT transaction_id, order_time, date_diff('second', priced, order_time) AS price_age_seconds,
       date_diff('second', order_time, consumed) AS wait_seconds, consumer_address
FROM (SELECT DISTINCT transaction_id, date_time AS order_time FROM calls WHERE prefix = 'BcYfW')
ASOF LEFT JOIN (SELECT DISTINCT date_time AS priced FROM calls WHERE prefix = 'BNuyR')
    ON order_time >= priced
ASOF LEFT JOIN (
    SELECT date_time AS consumed, min(fee_payer) AS consumer_address
    FROM calls WHERE prefix = 'HRDyP' GROUP BY ALL
) ON order_time < consumed
