-- uses: clean_rows
WITH blocks AS (
    SELECT *, count(*) OVER (PARTITION BY keeper_address) AS size
    FROM (SELECT DISTINCT keeper_address, block_height FROM clean_rows)
)
SELECT a.keeper_address AS keeper_a, b.keeper_address AS keeper_b, count(*) AS shared_blocks,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM blocks AS a
JOIN blocks AS b ON a.block_height = b.block_height AND a.keeper_address < b.keeper_address
GROUP BY a.keeper_address, b.keeper_address, a.size, b.size
HAVING shared_blocks >= 3 AND similarity >= 0.5
