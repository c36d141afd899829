-- uses: window_files
SELECT count(*) AS window_files, arg_max(window_end, object_name) AS after_time,
       after_time + INTERVAL 10 MINUTE AS till_time,
       (SELECT min(window_end) FROM window_files
        WHERE window_end NOT IN (SELECT window_start FROM window_files)) AS first_hole
FROM window_files
