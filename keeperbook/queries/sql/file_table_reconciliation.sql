-- uses: window_files
SELECT object_name, count(source_file) AS row_count, size_bytes,
       CASE WHEN size_bytes IS NULL THEN 'not_listed'
            WHEN size_bytes < 1000 AND row_count > 0 THEN 'marker_with_rows'
            WHEN size_bytes >= 1000 AND row_count = 0 THEN 'no_rows' ELSE 'ok' END AS status
FROM (SELECT object_name FROM window_files UNION SELECT source_file FROM keeper_transactions)
LEFT JOIN stored_objects USING (object_name)
LEFT JOIN keeper_transactions ON source_file = object_name
GROUP BY object_name, size_bytes
