-- uses: clean_rows
WITH pauses AS (
    SELECT keeper_address, date_diff(
        'second', lag(date_time) OVER (PARTITION BY keeper_address ORDER BY date_time), date_time
    ) AS pause
    FROM (SELECT DISTINCT keeper_address, date_time FROM clean_rows)
    QUALIFY pause IS NOT NULL
)
SELECT keeper_address, count(*) AS intervals,
       list(pause ORDER BY pause)[(count(*) + 1) // 2] AS median_interval,
       list(pause ORDER BY pause)[(count(*) * 9 + 9) // 10] AS p90_interval,
       first(pause ORDER BY repeats DESC, pause) AS usual_interval,
       max(repeats) / count(*) AS usual_share
FROM (SELECT *, count(*) OVER (PARTITION BY keeper_address, pause) AS repeats FROM pauses)
GROUP BY keeper_address
