-- uses: verdicts, fetched_rows
SELECT window_start, window_end, window_start::DATE AS window_date,
       strftime(window_start, '%Y%m%dT%H%M%S') AS window_id, requests, accepted_requests,
       CASE WHEN accepted_requests = requests THEN 'complete'
            WHEN accepted_requests = 0 THEN 'failed' ELSE 'partial' END AS status,
       coalesce(row_count, 0) AS row_count
FROM (
    SELECT window_start, window_end, count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (verdict = 'accepted') AS accepted_requests
    FROM verdicts GROUP BY ALL
) LEFT JOIN (
    SELECT window_start, window_end, count(*) AS row_count
    FROM (SELECT DISTINCT * EXCLUDE (response_id) FROM fetched_rows) GROUP BY ALL
) USING (window_start, window_end)
