-- uses: feed_rows
SELECT instruction_type, date_time AS silent_since,
       lead(date_time) OVER (PARTITION BY instruction_type ORDER BY date_time) AS resumed_at,
       date_diff('second', date_time, coalesce(resumed_at, max(date_time) OVER ()))
           AS silent_seconds
FROM (SELECT DISTINCT instruction_type, date_time FROM feed_rows)
QUALIFY silent_seconds > 600
