-- uses: window_manifest, fetched_rows, clean_rows
SELECT window_start, window_end, in_both, row_count - in_both AS only_fetched,
       in_table - in_both AS only_stored
FROM (
    SELECT *,
           (SELECT count(*) FROM clean_rows
            WHERE date_time >= w.window_start AND date_time < w.window_end) AS in_table,
           (SELECT count(*)
            FROM (SELECT DISTINCT * EXCLUDE (response_id) FROM fetched_rows) AS f
            NATURAL JOIN clean_rows
            WHERE f.window_start = w.window_start AND f.window_end = w.window_end) AS in_both
    FROM window_manifest AS w
    WHERE accepted_requests > 0
)
