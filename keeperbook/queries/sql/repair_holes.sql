-- Holes are cut at every window bound, and neighbouring pieces of one status are joined again.
-- uses: missing_windows, window_manifest, fetched_rows, clean_rows
WITH loaded AS (
    SELECT hole_start, hole_end, window_start, window_end
    FROM missing_windows JOIN window_manifest
    ON window_start < hole_end AND hole_start < window_end
    WHERE status = 'complete' AND window_start < window_end
), cuts AS (
    SELECT hole_start, unnest([hole_start, hole_end]) AS moment FROM missing_windows
    UNION
    SELECT hole_start, unnest([greatest(window_start, hole_start), least(window_end, hole_end)])
    FROM loaded
), pieces AS (
    SELECT hole_start, moment, lead(moment) OVER (PARTITION BY hole_start ORDER BY moment) AS next,
           EXISTS (SELECT 1 FROM loaded WHERE window_start <= moment AND moment < window_end) AS filled
    FROM cuts
), stretches AS (
    SELECT min(moment) AS stretch_start, max(next) AS stretch_end,
           if(filled, 'filled', 'open') AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY hole_start ORDER BY moment)
                  - row_number() OVER (PARTITION BY hole_start, filled ORDER BY moment) AS run
        FROM pieces WHERE next IS NOT NULL
    )
    GROUP BY hole_start, filled, run
), added AS (
    SELECT block_height, date_time, keeper_address, instruction_type, transaction_id
    FROM fetched_rows JOIN loaded USING (window_start, window_end)
    EXCEPT
    SELECT block_height, date_time, keeper_address, instruction_type, transaction_id FROM clean_rows
)
SELECT stretch_start, stretch_end, status, count(date_time) AS rows_added
FROM stretches LEFT JOIN added ON stretch_start <= date_time AND date_time < stretch_end
GROUP BY ALL
