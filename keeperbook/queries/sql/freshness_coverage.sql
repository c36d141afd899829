-- Each moment is fresh until the next one or for a minute; the part past midnight is split off.
-- uses: clean_rows
WITH spans AS (
    SELECT instruction_type, activity_date,
           least(60, date_diff('second', date_time, lead(date_time) OVER (
               PARTITION BY instruction_type ORDER BY date_time
           ))) AS span,
           least(span, date_diff('second', date_time, (activity_date + 1)::TIMESTAMP)) AS same_day
    FROM (SELECT DISTINCT instruction_type, activity_date, date_time FROM clean_rows)
)
SELECT activity_date, instruction_type, sum(part)::BIGINT AS fresh_seconds,
       sum(part) / 86400 AS fresh_share
FROM (
    SELECT instruction_type, activity_date, same_day AS part FROM spans
    UNION ALL
    SELECT instruction_type, activity_date + 1, span - same_day FROM spans
)
WHERE part > 0
GROUP BY ALL
