-- The daily rewards through the last closed day.
-- uses: all_rewards
SELECT *, total_time_by_address_instruction_type AS credited
FROM all_rewards
WHERE reward_date <= DATE '2022-06-12'
