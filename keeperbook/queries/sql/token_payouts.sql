-- uses: closed_rewards
WITH shares AS (
    SELECT *, round(daily_total_reward * 1000000)::BIGINT AS pool_units,
           pool_units::HUGEINT * credited // total_time_overall AS whole,
           pool_units::HUGEINT * credited % total_time_overall AS remainder
    FROM closed_rewards
    WHERE daily_total_reward >= 0 AND total_time_overall > 0
)
SELECT reward_date, keeper_address, instruction_type, pool_units::DECIMAL(31) AS pool_units,
       whole::DECIMAL(31) + (
           row_number() OVER (pool ORDER BY remainder DESC, keeper_address)
           <= pool_units - sum(whole) OVER pool
       )::BIGINT AS payout_units
FROM shares
WINDOW pool AS (PARTITION BY reward_date, instruction_type)
