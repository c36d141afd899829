"""SQL queries over the named relations exposed by ``jobs.lookups.run_sql``."""

# Summarize each keeper's activity and rewards as of a date. Both filters use partition columns.
KEEPER_SUMMARY_SQL = """
WITH work AS (
    SELECT keeper_address,
           count(DISTINCT transaction_id) AS transactions,
           sum(coalesce(seconds_since_last_txn, 0)) AS credited_seconds,
           max(date_time) AS last_seen
    FROM txn_time_lag
    WHERE gap_date <= :as_of_date
    GROUP BY keeper_address
),
earned AS (
    SELECT keeper_address, sum(daily_keeper_reward) AS total_keeper_reward
    FROM daily_rewards
    WHERE reward_date <= :as_of_date
    GROUP BY keeper_address
)
SELECT :as_of_date AS as_of_date, keeper_address, transactions, credited_seconds, last_seen,
       total_keeper_reward
FROM work LEFT JOIN earned USING (keeper_address)
"""
