-- Every night is run again over all the rows that it could see.
-- uses: clean_rows, closed_rewards
WITH gaps AS (
    SELECT reward_date, activity_date, keeper_address,
           if(instruction_type = 'ConsumeEvents', 'ConsumeEvents', 'OtherEvents') AS class,
           date_diff('second', lag(date_time) OVER (
               PARTITION BY reward_date, instruction_type
               ORDER BY date_time, block_height, transaction_id, keeper_address
           ), date_time) AS gap
    FROM (SELECT DISTINCT reward_date FROM closed_rewards)
    JOIN clean_rows ON loaded_at < reward_date + INTERVAL 1470 MINUTE
), nightly AS (
    SELECT reward_date, keeper_address, class AS instruction_type,
           sum(coalesce(gap, 0))::BIGINT AS nightly_seconds,
           sum(sum(coalesce(gap, 0))) OVER (PARTITION BY reward_date, class) AS nightly_total
    FROM gaps
    WHERE activity_date = reward_date
    GROUP BY reward_date, keeper_address, class
)
SELECT reward_date, keeper_address, instruction_type, nightly_seconds, credited AS final_seconds,
       nightly_seconds / nullif(nightly_total, 0) * daily_total_reward AS nightly_reward,
       daily_keeper_reward AS final_reward
FROM closed_rewards LEFT JOIN nightly USING (reward_date, keeper_address, instruction_type)
