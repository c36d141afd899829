-- The daily rewards of every rated date.
-- uses: time_share, pools
SELECT keeper_address, instruction_type, total_time_by_address_instruction_type, total_time_overall,
       pct_of_time, pool AS daily_total_reward, pct_of_time * pool AS daily_keeper_reward,
       reward_date
FROM time_share JOIN pools USING (reward_date, instruction_type)
