-- A complete window is taken if as many complete ones precede it as there are steps to the cursor.
-- uses: resume_cursor, window_manifest
SELECT window_start, window_end,
       'raw/' || window_date || '/' || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') || '-'
           || strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') || '.parquet' AS object_name,
       row_count
FROM window_manifest JOIN resume_cursor ON window_start >= after_time
WHERE status = 'complete' AND window_end = window_start + INTERVAL 10 MINUTE
  AND (epoch(window_start) - epoch(after_time)) % 600 = 0
QUALIFY (row_number() OVER (ORDER BY window_start) - 1) * 600
    = epoch(window_start) - epoch(after_time)
