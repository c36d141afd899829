-- uses: clean_rows
SELECT keeper_address, min(activity_date) AS first_day, max(activity_date) AS last_day,
       count(DISTINCT activity_date) AS streak_days, count(DISTINCT transaction_id) AS transactions,
       first_day - lag(last_day) OVER (PARTITION BY keeper_address ORDER BY first_day) - 1
           AS idle_days_before
FROM (
    SELECT *, activity_date
        - dense_rank() OVER (PARTITION BY keeper_address ORDER BY activity_date)::INT AS run
    FROM clean_rows
)
GROUP BY keeper_address, run
