-- uses: closed_rewards
SELECT DATE '2022-06-12' AS as_of_date, keeper_address,
       sum(daily_keeper_reward) AS total_keeper_reward
FROM closed_rewards
GROUP BY keeper_address
