-- uses: closed_rewards
WITH daily AS (
    SELECT keeper_address, reward_date, sum(coalesce(daily_keeper_reward, 0)) AS day_reward
    FROM closed_rewards
    GROUP BY ALL
)
SELECT d.keeper_address, d.reward_date, d.day_reward,
       sum(p.day_reward) FILTER (d.reward_date - p.reward_date < 7) AS reward_7d,
       sum(p.day_reward) AS reward_30d,
       count(*) FILTER (d.reward_date - p.reward_date < 7) AS reward_days_7d
FROM daily AS d
JOIN daily AS p
    ON p.keeper_address = d.keeper_address AND d.reward_date - p.reward_date BETWEEN 0 AND 29
GROUP BY ALL
