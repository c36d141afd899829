-- Every response with its verdict and, if it is accepted, its instructions.
SELECT response_id, request_id, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end, fetched_at,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN list_contains(json_keys(document), 'errors') THEN 'errors'
            WHEN json_type(document, '$.data.solana.instructions') IS DISTINCT FROM 'ARRAY'
                THEN 'no_instructions'
            ELSE 'accepted' END AS verdict,
       CASE WHEN verdict = 'accepted'
            THEN json_extract(document, '$.data.solana.instructions[*]') END AS instructions
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)
