-- uses: commands, closed_rewards
SELECT message_id, asked.keeper_address, as_of_date, max(reward_date) AS last_reward_date,
       sum(daily_keeper_reward) AS total_keeper_reward
FROM (SELECT *, least(sent_date - 1, DATE '2022-06-12') AS as_of_date FROM commands) AS asked
LEFT JOIN closed_rewards AS r
    ON r.keeper_address = asked.keeper_address AND reward_date <= as_of_date
WHERE command = 'rewards' AND asked.keeper_address IS NOT NULL
GROUP BY ALL
