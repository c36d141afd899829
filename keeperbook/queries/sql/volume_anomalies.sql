-- uses: clean_rows
WITH counted AS (
    SELECT instruction_type, date_trunc('hour', date_time) AS hour_start, count(*) AS n
    FROM clean_rows
    GROUP BY ALL
), grid AS (
    SELECT instruction_type, unnest((
        SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM counted
    )) AS hour_start
    FROM (SELECT DISTINCT instruction_type FROM counted)
)
SELECT instruction_type, hour_start, coalesce(n, 0) AS row_count,
       median(coalesce(n, 0)) OVER week_before::BIGINT AS baseline,
       CASE WHEN row_count >= 3 * baseline THEN 'spike'
            WHEN baseline >= 3 * row_count THEN 'drop' END AS anomaly_kind
FROM grid LEFT JOIN counted USING (instruction_type, hour_start)
WINDOW week_before AS (
    PARTITION BY instruction_type, hour(hour_start) ORDER BY hour_start
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER week_before = 7 AND anomaly_kind IS NOT NULL
    AND abs(row_count - baseline) >= 10
