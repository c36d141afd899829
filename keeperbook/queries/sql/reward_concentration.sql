-- uses: time_share
SELECT reward_date, instruction_type, n AS keepers, max(x) / total AS top_share,
       sum(x) FILTER (i > n - 10) / total AS top10_share, sum((x / total) ** 2) AS hhi,
       sum((2 * i - n - 1) * x) / (n * total) AS gini,
       count(*) FILTER (2 * (total - running) <= total) AS majority_keepers
FROM (
    SELECT *, total_time_by_address_instruction_type AS x, total_time_overall AS total,
           row_number() OVER ascending AS i,
           count(*) OVER (PARTITION BY reward_date, instruction_type) AS n,
           sum(total_time_by_address_instruction_type) OVER ascending AS running
    FROM time_share
    WHERE total_time_overall > 0
    WINDOW ascending AS (
        PARTITION BY reward_date, instruction_type
        ORDER BY total_time_by_address_instruction_type, keeper_address
    )
)
GROUP BY reward_date, instruction_type, n, total
