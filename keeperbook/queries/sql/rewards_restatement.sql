-- uses: merged_seconds, closed_rewards, pools
SELECT reward_date, keeper_address, instruction_type,
       if(credited IS NULL, 'inserted', 'updated') AS change_kind, credited AS old_seconds,
       new_seconds, daily_keeper_reward AS old_reward,
       new_seconds / nullif(new_total, 0) * pool AS new_reward
FROM merged_seconds
JOIN pools USING (reward_date, instruction_type)
LEFT JOIN closed_rewards USING (reward_date, keeper_address, instruction_type)
WHERE credited IS NULL OR credited <> new_seconds OR total_time_overall <> new_total
