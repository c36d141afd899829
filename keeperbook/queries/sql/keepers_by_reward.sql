-- uses: keeper_stats
SELECT row_number() OVER (
           ORDER BY round(avg_daily_consume_events_reward, 6) DESC NULLS LAST, keeper_address
       ) AS keeper_rank,
       keeper_address, number_of_days_keeping, avg_daily_consume_events_reward,
       avg_daily_other_events_reward
FROM keeper_stats
WHERE first_keeper_day IS NOT NULL
