-- uses: txn_time_lag, total_rewards_as_of
SELECT keeper_address, count(DISTINCT transaction_id) AS transactions,
       transactions - count(DISTINCT transaction_id) FILTER (seconds_since_last_txn > 0)
           AS wasted_transactions,
       transactions * 0.000005::DOUBLE AS total_sol_burn,
       wasted_transactions * 0.000005::DOUBLE AS wasted_sol_burn, total_keeper_reward,
       total_keeper_reward / transactions AS reward_per_transaction
FROM txn_time_lag LEFT JOIN total_rewards_as_of USING (keeper_address)
WHERE date_time::DATE <= DATE '2022-06-12'
GROUP BY keeper_address, total_keeper_reward
