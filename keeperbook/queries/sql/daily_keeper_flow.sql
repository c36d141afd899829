-- uses: clean_rows
WITH calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
        AS d
    FROM clean_rows
), states AS (
    SELECT d, bool_or(activity_date = d) AS today, bool_or(activity_date = d - 1) AS eve,
           bool_or(activity_date < d) AS earlier
    FROM calendar
    JOIN (SELECT DISTINCT keeper_address, activity_date FROM clean_rows) ON activity_date <= d
    GROUP BY d, keeper_address
)
SELECT d AS activity_date, count(*) FILTER (today) AS active_keepers,
       count(*) FILTER (today AND NOT earlier) AS new_keepers,
       count(*) FILTER (today AND eve) AS continuing_keepers,
       count(*) FILTER (today AND earlier AND NOT eve) AS returning_keepers,
       count(*) FILTER (eve AND NOT today) AS lapsed_keepers,
       (SELECT count(DISTINCT transaction_id) FROM clean_rows AS c WHERE c.activity_date = d)
           AS transactions
FROM states
GROUP BY d
