-- uses: window_files
SELECT max(window_end) OVER (
           ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS hole_start,
       window_start AS hole_end,
       ceil(date_diff('second', hole_start, hole_end) / 600)::BIGINT AS windows_to_fetch
FROM window_files
WHERE window_end > window_start
QUALIFY hole_start < hole_end
