-- uses: closed_rewards
WITH ranked AS (
    SELECT reward_date, instruction_type, row_number() OVER (
               PARTITION BY reward_date, instruction_type ORDER BY credited DESC, keeper_address
           ) AS keeper_rank,
           keeper_address, credited AS credited_seconds, daily_keeper_reward
    FROM closed_rewards
)
SELECT today.*, eve.keeper_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS eve ON eve.reward_date = today.reward_date - 1
    AND eve.instruction_type = today.instruction_type AND eve.keeper_address = today.keeper_address
WHERE today.keeper_rank <= 10
