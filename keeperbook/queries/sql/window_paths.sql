SELECT object_name,
       try_cast(regexp_extract(segments[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS folder_date,
       try_strptime(found[1], '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       try_strptime(found[-1], '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       strftime(window_start, '%Y-%m') AS window_month,
       strftime(window_start, 'raw/%Y-%m-%d/%Y-%m-%dT%H:%M:%SZ-')
           || strftime(window_start + INTERVAL 10 MINUTE, '%Y-%m-%dT%H:%M:%SZ.parquet')
           AS expected_name,
       coalesce(object_name = expected_name, false) AS is_regular
FROM (
    SELECT object_name, string_split(object_name, '/') AS segments,
           regexp_extract_all(segments[-1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AS found
    FROM stored_objects
)
