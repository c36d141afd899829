SELECT source_file, count(*) AS row_count, count(DISTINCT loaded_at) AS loads,
       count(DISTINCT record) AS records,
       count(*) - count(DISTINCT (record, loaded_at)) AS repeats_within_load,
       count(DISTINCT (record, loaded_at)) - count(DISTINCT record) AS repeats_across_loads,
       count(DISTINCT record) FILTER (files > 1) AS records_in_other_files
FROM (
    SELECT *, count(DISTINCT source_file) OVER (PARTITION BY record) AS files
    FROM (
        SELECT source_file, loaded_at, dense_rank() OVER (
            ORDER BY block_height, block_timestamp_iso8601, keeper_address, instruction_type,
                     transaction_id
        ) AS record
        FROM keeper_transactions
    )
)
GROUP BY source_file
