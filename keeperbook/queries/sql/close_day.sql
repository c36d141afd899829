-- uses: closed_rewards, keepers_by_transactions
SELECT DATE '2022-06-12' AS as_of_date, keeper_address,
       sum(daily_keeper_reward) FILTER (reward_date < DATE '2022-06-12') AS previous_total,
       sum(daily_keeper_reward) FILTER (reward_date = DATE '2022-06-12') AS day_reward,
       sum(daily_keeper_reward) AS total_keeper_reward, total_transactions_confirmed
FROM keepers_by_transactions LEFT JOIN closed_rewards USING (keeper_address)
GROUP BY keeper_address, total_transactions_confirmed
