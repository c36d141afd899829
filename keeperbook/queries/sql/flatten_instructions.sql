-- uses: verdicts
SELECT response_id, (place - 1)::INT AS element_index,
       e ->> '$.program.id' AS program_id,
       e ->> '$.program.name' AS program_name,
       e ->> '$.program.parsedName' AS program_parsed_name,
       e ->> '$.action.name' AS action_name,
       e ->> '$.action.type' AS action_type,
       e ->> '$.data.base58' AS payload,
       try_cast(e ->> '$.external' AS BOOLEAN) AS is_external,
       e ->> '$.transaction.signature' AS transaction_id,
       try_cast(e ->> '$.transaction.success' AS BOOLEAN) AS success,
       try_cast(e ->> '$.transaction.transactionIndex' AS BIGINT) AS transaction_index,
       e ->> '$.transaction.feePayer' AS fee_payer,
       e ->> '$.log.logs' AS log_logs,
       e ->> '$.log.instruction' AS log_instruction,
       e ->> '$.log.result' AS log_result,
       try_cast(e ->> '$.accountsCount' AS BIGINT) AS accounts_count,
       try_cast(e ->> '$.block.height' AS BIGINT) AS block_height,
       e ->> '$.block.timestamp.iso8601' AS block_timestamp_iso8601
FROM (
    SELECT response_id, unnest(instructions) AS e, generate_subscripts(instructions, 1) AS place
    FROM verdicts
)
