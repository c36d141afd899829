-- uses: feed_rows, pools
WITH gaps AS (
    SELECT keeper_address, date_time::DATE AS reward_date,
           if(instruction_type = 'ConsumeEvents', 'ConsumeEvents', 'OtherEvents') AS class,
           date_diff('second', lag(date_time) OVER (
               PARTITION BY instruction_type
               ORDER BY date_time, block_height, transaction_id, keeper_address
           ), date_time) AS gap
    FROM feed_rows
), sums AS (
    SELECT keeper_address, reward_date, class AS instruction_type,
           sum(coalesce(gap, 0))::BIGINT AS credited
    FROM gaps
    GROUP BY ALL
)
SELECT keeper_address, instruction_type, credited AS total_time_by_address_instruction_type,
       sum(credited) OVER (PARTITION BY reward_date, instruction_type)::BIGINT
           AS total_time_overall,
       credited / nullif(total_time_overall, 0) AS pct_of_time, pool AS daily_total_reward,
       pct_of_time * pool AS daily_keeper_reward, reward_date
FROM sums JOIN pools USING (reward_date, instruction_type)
