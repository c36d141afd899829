-- uses: clean_rows
SELECT activity_date, count(*) AS row_count, count(*) FILTER (delay > 3600) AS over_one_hour,
       count(*) FILTER (delay > 86400) AS over_one_day,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, floor(epoch(loaded_at) - epoch(date_time))::BIGINT AS delay FROM clean_rows)
GROUP BY activity_date
