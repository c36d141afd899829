-- uses: txn_time_lag
SELECT reward_date, keeper_address, class AS instruction_type,
       credited AS total_time_by_address_instruction_type,
       sum(credited) OVER (PARTITION BY reward_date, class)::BIGINT AS total_time_overall,
       credited / nullif(total_time_overall, 0) AS pct_of_time
FROM (
    SELECT date_time::DATE AS reward_date, keeper_address,
           if(instruction_type = 'ConsumeEvents', 'ConsumeEvents', 'OtherEvents') AS class,
           sum(coalesce(seconds_since_last_txn, 0))::BIGINT AS credited
    FROM txn_time_lag
    GROUP BY ALL
)
