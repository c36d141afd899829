-- uses: program_calls
WITH attempts AS (
    SELECT DISTINCT fee_payer, instruction_type, transaction_id, date_time, success
    FROM program_calls
    WHERE is_keeper_type AND fee_payer IS NOT NULL AND transaction_id IS NOT NULL
      AND date_time IS NOT NULL
)
SELECT f.fee_payer AS keeper_address, f.instruction_type, f.transaction_id,
       f.date_time AS failed_at,
       first(s.transaction_id ORDER BY s.date_time, s.transaction_id) AS retry_transaction_id,
       min(date_diff('second', f.date_time, s.date_time)) AS retry_seconds
FROM attempts AS f
LEFT JOIN (SELECT * FROM attempts WHERE success) AS s
    ON s.fee_payer = f.fee_payer AND s.instruction_type = f.instruction_type
    AND s.date_time > f.date_time AND s.date_time <= f.date_time + INTERVAL 60 SECOND
WHERE NOT f.success
GROUP BY ALL
