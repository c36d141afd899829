-- uses: clean_rows
WITH marked AS (
    SELECT *, date_diff(
        'second', lag(date_time) OVER (PARTITION BY keeper_address ORDER BY date_time), date_time
    ) > 1800 AS opens
    FROM clean_rows
)
SELECT keeper_address, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) AS row_count, count(DISTINCT transaction_id) AS transactions
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY keeper_address ORDER BY date_time) AS run
    FROM marked
)
GROUP BY keeper_address, run
