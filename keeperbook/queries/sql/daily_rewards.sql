-- uses: all_rewards
SELECT * FROM all_rewards WHERE reward_date = DATE '2022-06-12'
