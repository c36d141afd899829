-- uses: total_rewards_as_of
SELECT keeper_address,
       'Your wallet has earned ' || coalesce(format('{:,.2f}', total_keeper_reward), 'nan')
           || ' tokens as of 2022-06-12 23:59:59 UTC' AS message
FROM total_rewards_as_of
