-- uses: program_calls
SELECT prefix, count(*) AS row_count, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT fee_payer) AS wallets, min(date_time) AS first_seen,
       max(date_time) AS last_seen
FROM program_calls
WHERE success AND prefix <> '' AND instruction_type IS NULL
GROUP BY prefix
