-- uses: txn_time_lag
SELECT bundle, count(*) AS transactions, count(DISTINCT keeper_address) AS keepers,
       sum(credited)::BIGINT AS credited_seconds, avg(credited) AS seconds_per_transaction
FROM (
    SELECT keeper_address, sum(coalesce(seconds_since_last_txn, 0)) AS credited,
           string_agg(DISTINCT instruction_type, '+' ORDER BY instruction_type) AS bundle
    FROM txn_time_lag
    GROUP BY keeper_address, transaction_id
)
GROUP BY bundle
