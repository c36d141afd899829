-- uses: clean_rows
SELECT transaction_id, count(DISTINCT block_height) AS heights, count(DISTINCT date_time) AS times,
       count(DISTINCT keeper_address) AS keepers, min(block_height) AS first_height,
       max(block_height) AS last_height
FROM clean_rows
GROUP BY transaction_id
HAVING greatest(heights, times, keepers) > 1
