-- uses: merged_gaps, txn_time_lag
SELECT gap_date, keeper_address, instruction_type, transaction_id, block_height, date_time,
       gap AS seconds_since_last_txn,
       CASE WHEN origin = 'inserted' THEN 'inserted'
            WHEN gap IS DISTINCT FROM old.seconds_since_last_txn THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged_gaps LEFT JOIN txn_time_lag old
USING (keeper_address, instruction_type, transaction_id, block_height, date_time)
