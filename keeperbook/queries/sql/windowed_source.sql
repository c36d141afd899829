-- uses: verdicts
WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY window_start, request_id ORDER BY fetched_at, response_id
    ) AS attempt
    FROM verdicts
), outcomes AS (
    SELECT window_start, coalesce(min(attempt) FILTER (verdict = 'accepted'), max(attempt)) AS used,
           arg_min(len(instructions), attempt) FILTER (verdict = 'accepted') AS received
    FROM attempts
    WHERE attempt <= 11
    GROUP BY window_start, request_id
)
SELECT window_start, count(used) AS requests, coalesce(sum(used), 0)::BIGINT AS attempts,
       count(used) - count(received) AS failed_requests,
       coalesce(sum(received), 0)::BIGINT AS instruction_count,
       coalesce(sum(75 * (used - 1) * (used - 2)), 0)::BIGINT AS wait_seconds
FROM range(TIMESTAMP '2022-05-04 00:00:00', TIMESTAMP '2022-05-05 03:30:00', INTERVAL 10 MINUTE)
    AS windows(window_start)
LEFT JOIN outcomes USING (window_start)
GROUP BY window_start
