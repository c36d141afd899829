-- uses: clean_rows
WITH silences AS (
    SELECT instruction_type, lag(date_time) OVER in_order AS outage_start, date_time AS outage_end,
           date_diff('second', outage_start, outage_end) AS outage_seconds,
           lag(keeper_address) OVER in_order AS last_keeper, keeper_address AS credited_keeper
    FROM clean_rows
    WINDOW in_order AS (
        PARTITION BY instruction_type
        ORDER BY date_time, block_height, transaction_id, keeper_address
    )
    QUALIFY outage_seconds > 600
)
SELECT * EXCLUDE (opens, object_name, size_bytes, updated_at),
       count(*) FILTER (
           opens >= outage_start AND opens + INTERVAL 10 MINUTE <= outage_end
           AND object_name IS NULL
       ) AS unloaded_windows
FROM (
    SELECT *, unnest(generate_series(
        time_bucket(INTERVAL 10 MINUTE, outage_start), outage_end, INTERVAL 10 MINUTE
    )) AS opens
    FROM silences
)
LEFT JOIN stored_objects ON object_name = strftime(opens, 'raw/%Y-%m-%d/%Y-%m-%dT%H:%M:%SZ-')
    || strftime(opens + INTERVAL 10 MINUTE, '%Y-%m-%dT%H:%M:%SZ.parquet')
GROUP BY ALL
