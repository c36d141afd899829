-- uses: program_calls
WITH calls AS (
    SELECT date_time::DATE AS activity_date, instruction_type,
           [split_part(line, ' ', 2) FOR line IN string_split(log.logs, chr(10))
            IF regexp_full_match(line, 'used \d{1,9} of \d{1,9} units')][-1]::BIGINT AS units
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM program_calls)
    WHERE success AND date_time IS NOT NULL AND instruction_type IS NOT NULL
)
SELECT activity_date, instruction_type, count(units) AS measured,
       count(*) - count(units) AS unmeasured, sum(units)::BIGINT AS total_units,
       list(units ORDER BY units NULLS LAST)[(measured + 1) // 2] AS median_units,
       list(units ORDER BY units NULLS LAST)[(measured * 95 + 99) // 100] AS p95_units,
       max(units) AS max_units
FROM calls
GROUP BY activity_date, instruction_type
