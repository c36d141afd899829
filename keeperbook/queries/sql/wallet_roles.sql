-- uses: program_calls
SELECT wallet_address,
       CASE WHEN keeper_transactions > 0 AND trading_transactions > 0 THEN 'both'
            WHEN keeper_transactions > 0 THEN 'keeper'
            WHEN trading_transactions > 0 THEN 'trader' ELSE 'neither' END AS wallet_role,
       keeper_transactions, trading_transactions, other_transactions
FROM (
    SELECT fee_payer AS wallet_address,
           count(DISTINCT transaction_id) FILTER (is_keeper_type) AS keeper_transactions,
           count(DISTINCT transaction_id) FILTER (NOT is_keeper_type) AS trading_transactions,
           count(DISTINCT transaction_id) FILTER (is_keeper_type IS NULL) AS other_transactions
    FROM program_calls
    WHERE success AND fee_payer IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY fee_payer
)
