-- uses: total_rewards_as_of, keeper_stats
SELECT keeper_address, DATE '2022-06-12' AS as_of_date,
       total_transactions_confirmed IS NOT NULL AS found, total_keeper_reward, first_keeper_day,
       number_of_days_keeping, total_transactions_confirmed
FROM (SELECT 'KeepR7uXw3nYb5QmZt8cVd2FgHs4JpLa6Ne9TyCo1Bxk' AS keeper_address)
LEFT JOIN total_rewards_as_of USING (keeper_address)
LEFT JOIN keeper_stats USING (keeper_address)
