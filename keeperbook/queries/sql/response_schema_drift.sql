-- uses: verdicts
WITH RECURSIVE nodes(response_id, window_start, path, node) AS (
    SELECT response_id, window_start, []::VARCHAR[], unnest(instructions) FROM verdicts
    UNION ALL
    SELECT response_id, window_start, list_append(path, name), member
    FROM (
        SELECT *, unnest(json_keys(node)) AS name, unnest(json_extract(node, '$.*')) AS member
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
)
SELECT array_to_string(path, '.') AS field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT response_id) AS responses,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM (SELECT *, coalesce(json_type(node), 'NULL') AS kind FROM nodes)
WHERE len(path) > 0 AND kind <> 'OBJECT'
GROUP BY ALL
