-- uses: daily_rewards_backfill, ingested_dates
SELECT window_date AS as_of_date, keeper_address, sum(daily_keeper_reward) AS total_keeper_reward
FROM ingested_dates JOIN daily_rewards_backfill ON reward_date <= window_date
WHERE is_closed
GROUP BY ALL
