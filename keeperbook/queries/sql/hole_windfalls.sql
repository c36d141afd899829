-- uses: txn_time_lag, missing_windows, closed_rewards
SELECT reward_date, keeper_address, instruction_type, credited AS credited_seconds,
       sum(part)::BIGINT AS unloaded_seconds, daily_keeper_reward,
       daily_keeper_reward * unloaded_seconds / credited AS reward_at_risk
FROM (
    SELECT date_time::DATE AS reward_date, keeper_address,
           if(instruction_type = 'ConsumeEvents', 'ConsumeEvents', 'OtherEvents')
               AS instruction_type,
           date_diff('second', greatest(since, hole_start), least(date_time, hole_end)) AS part
    FROM (SELECT *, date_time - to_seconds(seconds_since_last_txn) AS since FROM txn_time_lag)
    JOIN missing_windows ON since < hole_end AND date_time > hole_start
    WHERE since < date_time
) JOIN closed_rewards USING (reward_date, keeper_address, instruction_type)
GROUP BY reward_date, keeper_address, instruction_type, credited, daily_keeper_reward
