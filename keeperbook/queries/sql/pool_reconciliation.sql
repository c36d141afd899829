-- uses: time_share, pools
WITH dates AS (
    SELECT reward_date, unnest(['ConsumeEvents', 'OtherEvents']) AS instruction_type,
           (SELECT count(*) FROM reward_rates AS r WHERE r.reward_date = d.reward_date) AS rate_rows
    FROM (SELECT reward_date FROM reward_rates UNION SELECT reward_date FROM time_share) AS d
    WHERE reward_date <= DATE '2022-06-12'
)
SELECT reward_date, instruction_type,
       CASE WHEN rate_rows = 0 THEN 'no_rate' WHEN rate_rows > 1 THEN 'repeated_rate'
            WHEN pool IS NULL THEN 'no_pool' WHEN count(keeper_address) = 0 THEN 'no_activity'
            WHEN max(total_time_overall) = 0 THEN 'zero_time' ELSE 'paid' END AS status,
       pool, count(keeper_address) AS keepers, coalesce(sum(pct_of_time * pool), 0) AS paid_out
FROM dates
LEFT JOIN pools USING (reward_date, instruction_type)
LEFT JOIN time_share USING (reward_date, instruction_type)
GROUP BY reward_date, instruction_type, rate_rows, pool
