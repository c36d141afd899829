-- uses: clean_rows, pools
WITH gaps AS (
    SELECT *, date_diff('second', lag(date_time) OVER (
        PARTITION BY gap_rule, CASE gap_rule WHEN 'type' THEN instruction_type
                                             WHEN 'class' THEN class
                                             WHEN 'keeper' THEN keeper_address END
        ORDER BY date_time, block_height, transaction_id, keeper_address, instruction_type
    ), date_time) AS gap
    FROM (
        SELECT *, unnest(['type', 'class', 'keeper', 'any']) AS gap_rule,
               if(instruction_type = 'ConsumeEvents', 'ConsumeEvents', 'OtherEvents') AS class
        FROM clean_rows
    )
), sums AS (
    SELECT gap_rule, activity_date AS reward_date, keeper_address, class AS instruction_type,
           sum(coalesce(gap, 0)) AS credited,
           sum(sum(coalesce(gap, 0))) OVER (PARTITION BY gap_rule, activity_date, class) AS total
    FROM gaps
    WHERE activity_date <= DATE '2022-06-12'
    GROUP BY gap_rule, activity_date, keeper_address, class
)
SELECT gap_rule, keeper_address, sum(credited)::BIGINT AS credited_seconds,
       sum(credited / nullif(total, 0) * pool) AS total_keeper_reward
FROM sums JOIN pools USING (reward_date, instruction_type)
GROUP BY ALL
