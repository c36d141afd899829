-- uses: clean_rows, fetched_rows, ingest_catch_up, ingested_dates, daily_rewards_backfill, pools
WITH closed AS (
    SELECT window_date
    FROM (SELECT window_date FROM ingested_dates UNION SELECT window_start::DATE FROM ingest_catch_up)
    QUALIFY window_date < max(window_date) OVER ()
), enlarged AS (
    SELECT block_height, date_time, keeper_address, instruction_type, transaction_id FROM clean_rows
    UNION
    SELECT block_height, date_time, keeper_address, instruction_type, transaction_id
    FROM fetched_rows JOIN ingest_catch_up USING (window_start, window_end)
), gaps AS (
    SELECT keeper_address, date_time::DATE AS reward_date,
           if(instruction_type = 'ConsumeEvents', 'ConsumeEvents', 'OtherEvents') AS class,
           coalesce(date_diff('second', lag(date_time) OVER (
               PARTITION BY instruction_type
               ORDER BY date_time, block_height, transaction_id, keeper_address
           ), date_time), 0) AS gap
    FROM enlarged
), rewards AS (
    SELECT keeper_address, true AS is_new,
           gap / nullif(sum(gap) OVER (PARTITION BY reward_date, class), 0) * pool AS reward
    FROM gaps JOIN pools USING (reward_date)
    WHERE class = instruction_type AND reward_date IN (
        SELECT * FROM closed EXCEPT SELECT window_date FROM ingested_dates WHERE is_closed)
    UNION ALL
    SELECT keeper_address, false, daily_keeper_reward FROM daily_rewards_backfill
), counts AS (
    SELECT as_of_date, keeper_address, count(DISTINCT transaction_id) AS transactions
    FROM enlarged JOIN (SELECT max(window_date) AS as_of_date FROM closed)
    ON date_time::DATE <= as_of_date
    GROUP BY ALL
)
SELECT as_of_date, keeper_address, sum(reward) FILTER (is_new) AS new_reward,
       sum(reward) AS total_keeper_reward, transactions AS total_transactions_confirmed
FROM counts LEFT JOIN rewards USING (keeper_address)
GROUP BY ALL
