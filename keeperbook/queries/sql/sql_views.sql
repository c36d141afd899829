-- uses: txn_time_lag, all_rewards
SELECT DATE '2022-05-31' AS as_of_date, keeper_address,
       count(DISTINCT transaction_id) AS transactions,
       sum(coalesce(seconds_since_last_txn, 0))::BIGINT AS credited_seconds,
       max(date_time) AS last_seen,
       (SELECT sum(daily_keeper_reward) FROM all_rewards
        WHERE all_rewards.keeper_address = txn_time_lag.keeper_address
          AND reward_date <= DATE '2022-05-31') AS total_keeper_reward
FROM txn_time_lag
WHERE date_time::DATE <= DATE '2022-05-31'
GROUP BY keeper_address
