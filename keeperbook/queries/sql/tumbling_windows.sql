-- uses: clean_rows
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, date_time) AS window_start FROM clean_rows
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(date_time) AS row_count,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT keeper_address) AS keepers
FROM (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 MINUTE))
        AS window_start
    FROM placed
) LEFT JOIN placed USING (window_start)
GROUP BY window_start
