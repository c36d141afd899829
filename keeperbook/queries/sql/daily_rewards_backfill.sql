-- uses: all_rewards, ingested_dates
SELECT * FROM all_rewards
WHERE reward_date IN (SELECT window_date FROM ingested_dates WHERE is_closed)
