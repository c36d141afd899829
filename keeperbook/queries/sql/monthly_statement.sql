-- uses: closed_rewards
SELECT total_level, if(total_level = 'all', 'ALL', strftime(reward_date, '%Y-%m')) AS reward_month,
       if(total_level IN ('class', 'keeper'), r.keeper_address, 'ALL') AS keeper_address,
       if(total_level = 'class', r.instruction_type, 'ALL') AS instruction_type,
       count(DISTINCT r.keeper_address) AS keepers, count(DISTINCT reward_date) AS reward_days,
       sum(credited)::BIGINT AS credited_seconds, sum(coalesce(daily_keeper_reward, 0)) AS reward
FROM (SELECT *, unnest(['class', 'keeper', 'month', 'all']) AS total_level FROM closed_rewards) AS r
GROUP BY 1, 2, 3, 4
