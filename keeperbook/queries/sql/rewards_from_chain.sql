-- uses: feed_rows, stream_provisional_rewards
SELECT as_of_date, keeper_address, count(DISTINCT reward_date) AS reward_days,
       sum(total_time_by_address_instruction_type)::BIGINT AS credited_seconds,
       sum(daily_keeper_reward) AS total_keeper_reward
FROM stream_provisional_rewards
JOIN (SELECT max(date_time)::DATE - 1 AS as_of_date FROM feed_rows) ON reward_date <= as_of_date
GROUP BY ALL
