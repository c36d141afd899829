-- uses: window_files
SELECT window_date, count(object_name) AS window_files,
       count(*) FILTER (size_bytes < 1000) AS empty_windows,
       window_date < max(window_date) OVER () AS is_closed,
       'daily/' || window_date || '/' || window_date || '-daily-aggregation.parquet'
           IN (SELECT object_name FROM stored_objects) AS is_compacted
FROM (
    SELECT DISTINCT try_cast(regexp_extract(object_name, '^raw/(\d{4}-\d\d-\d\d)/', 1) AS DATE)
        AS window_date
    FROM stored_objects
) LEFT JOIN window_files ON folder_date = window_date
WHERE window_date IS NOT NULL
GROUP BY window_date
