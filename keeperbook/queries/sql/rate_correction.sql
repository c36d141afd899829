-- uses: time_share, pools, ingested_dates, total_rewards_history
WITH corrections(reward_date, consume, other) AS (
    VALUES (DATE '2022-05-11', 46000, 20000), (DATE '2022-05-17', 49000, 19500),
           (DATE '2022-05-26', 48500, 19000)
), corrected AS (
    SELECT * FROM pools WHERE reward_date NOT IN (SELECT reward_date FROM corrections)
    UNION ALL
    SELECT reward_date, unnest(['ConsumeEvents', 'OtherEvents']), unnest([consume, other])
    FROM corrections
), closed AS (
    SELECT window_date FROM ingested_dates WHERE is_closed
), totals AS (
    SELECT window_date AS as_of_date, keeper_address, sum(pct_of_time * pool) AS new_total
    FROM time_share
    JOIN corrected USING (reward_date, instruction_type)
    JOIN closed ON reward_date <= window_date
    WHERE reward_date IN (SELECT window_date FROM closed) AND window_date >= DATE '2022-05-11'
    GROUP BY ALL
)
SELECT as_of_date, keeper_address, total_keeper_reward AS old_total, new_total,
       old.keeper_address IS NULL AS is_new
FROM totals LEFT JOIN total_rewards_history old USING (as_of_date, keeper_address)
