-- The excess is passed on again and again; after twenty passes nobody new can reach the cap.
-- uses: closed_rewards
WITH RECURSIVE factors(reward_date, instruction_type, pass, factor) AS (
    SELECT DISTINCT reward_date, instruction_type, 0, 1::DOUBLE
    FROM closed_rewards
    WHERE total_time_overall > 0
    UNION ALL
    SELECT reward_date, instruction_type, pass + 1,
           coalesce((1 - 0.05::DOUBLE * count(*) FILTER (factor * pct_of_time >= 0.05))
                    / sum(pct_of_time) FILTER (factor * pct_of_time < 0.05), factor)
    FROM factors JOIN closed_rewards USING (reward_date, instruction_type)
    WHERE pass < 21 AND credited > 0
    GROUP BY reward_date, instruction_type, pass, factor
)
SELECT reward_date, keeper_address, instruction_type, pct_of_time,
       least(0.05, factor * pct_of_time) AS capped_share,
       capped_share * daily_total_reward AS capped_reward
FROM closed_rewards JOIN factors USING (reward_date, instruction_type)
WHERE pass = 21
