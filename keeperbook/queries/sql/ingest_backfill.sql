-- uses: verdicts, fetched_rows
SELECT window_start, block_height, block_timestamp_iso8601, keeper_address, instruction_type,
       transaction_id
FROM fetched_rows
WHERE response_id IN (
    SELECT response_id FROM verdicts
    WHERE verdict = 'accepted' AND window_start >= TIMESTAMP '2022-05-04 00:00:00'
      AND window_start < TIMESTAMP '2022-05-05 03:30:00'
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
