-- Both pools of every date that has exactly one rate row.
SELECT reward_date, instruction_type, CASE WHEN isfinite(pool) THEN pool END AS pool
FROM (
    SELECT reward_date, unnest(['ConsumeEvents', 'OtherEvents']) AS instruction_type,
           unnest([consume_events_reward, other_events_reward]) AS pool
    FROM reward_rates
    WHERE reward_date IN (SELECT reward_date FROM reward_rates GROUP BY 1 HAVING count(*) = 1)
)
