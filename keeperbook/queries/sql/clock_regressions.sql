-- uses: clean_rows
WITH blocks AS (
    SELECT block_height, min(date_time) AS earliest, max(date_time) AS latest
    FROM clean_rows
    GROUP BY block_height
), compared AS (
    SELECT *,
           list_reverse_sort(list(earliest) OVER (
               ORDER BY block_height ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))[2] AS below,
           list_sort(list(latest) OVER (
               ORDER BY block_height ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING))[2] AS above
    FROM blocks
)
SELECT block_height, earliest AS block_time, 'behind' AS direction,
       date_diff('second', earliest, below) AS seconds_off
FROM compared WHERE earliest < below
UNION ALL
SELECT block_height, latest, 'ahead', date_diff('second', above, latest)
FROM compared WHERE latest > above
