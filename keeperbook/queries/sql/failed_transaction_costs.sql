-- uses: program_calls
WITH calls AS (
    SELECT fee_payer AS keeper_address, transaction_id, success, log.result AS result
    FROM program_calls
    WHERE is_keeper_type AND fee_payer IS NOT NULL AND transaction_id IS NOT NULL
)
SELECT keeper_address, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT transaction_id) FILTER (NOT success) AS failed_transactions,
       failed_transactions / transactions AS failure_rate,
       failed_transactions * 0.000005::DOUBLE AS failed_sol_burn,
       (SELECT result FROM calls AS own
        WHERE own.keeper_address = calls.keeper_address AND NOT success AND result IS NOT NULL
        GROUP BY result ORDER BY count(DISTINCT transaction_id) DESC, result LIMIT 1) AS top_error
FROM calls
GROUP BY keeper_address
