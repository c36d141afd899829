-- uses: closed_rewards, keepers_by_transactions
SELECT counts.keeper_address, earned.* EXCLUDE (keeper_address),
       counts.* EXCLUDE (keeper_rank, keeper_address)
FROM keepers_by_transactions AS counts
LEFT JOIN (
    SELECT keeper_address, min(reward_date) AS first_keeper_day,
           count(DISTINCT reward_date) AS number_of_days_keeping,
           avg(daily_keeper_reward) FILTER (consumes) AS avg_daily_consume_events_reward,
           avg(daily_keeper_reward) FILTER (NOT consumes) AS avg_daily_other_events_reward,
           max(daily_keeper_reward) FILTER (consumes) AS best_consume_events_reward,
           max(daily_keeper_reward) FILTER (NOT consumes) AS best_other_events_reward,
           min(daily_keeper_reward) FILTER (consumes) AS worst_consume_events_reward,
           min(daily_keeper_reward) FILTER (NOT consumes) AS worst_other_events_reward,
           avg(pct_of_time) FILTER (consumes) AS avg_daily_consume_events_pct_of_time,
           avg(pct_of_time) FILTER (NOT consumes) AS avg_daily_other_events_pct_of_time,
           max(pct_of_time) FILTER (consumes) AS best_consume_events_pct_of_time,
           max(pct_of_time) FILTER (NOT consumes) AS best_other_events_pct_of_time,
           min(pct_of_time) FILTER (consumes) AS worst_consume_events_pct_of_time,
           min(pct_of_time) FILTER (NOT consumes) AS worst_other_events_pct_of_time
    FROM (SELECT *, instruction_type = 'ConsumeEvents' AS consumes FROM closed_rewards)
    GROUP BY keeper_address
) AS earned ON earned.keeper_address = counts.keeper_address
