-- uses: txn_time_lag
SELECT date_time::DATE AS activity_date, instruction_type, count(*) AS gap_count,
       list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100] AS p50_gap,
       list(gap ORDER BY gap)[(count(*) * 90 + 99) // 100] AS p90_gap,
       list(gap ORDER BY gap)[(count(*) * 99 + 99) // 100] AS p99_gap, max(gap) AS max_gap
FROM (SELECT *, seconds_since_last_txn AS gap FROM txn_time_lag)
WHERE gap IS NOT NULL
GROUP BY ALL
