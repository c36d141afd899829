-- Each keeper's seconds and the class's total on the merged history, through the last closed day.
-- uses: merged_gaps
SELECT keeper_address, gap_date AS reward_date, class AS instruction_type,
       sum(coalesce(gap, 0))::BIGINT AS new_seconds,
       sum(sum(coalesce(gap, 0))) OVER (PARTITION BY gap_date, class) AS new_total
FROM (
    SELECT *, if(instruction_type = 'ConsumeEvents', 'ConsumeEvents', 'OtherEvents') AS class
    FROM merged_gaps
)
WHERE gap_date <= DATE '2022-06-12'
GROUP BY keeper_address, gap_date, class
