-- uses: clean_rows
WITH entries AS (
    SELECT unnest(list(DISTINCT keeper_address)) AS keeper_address,
           first(keeper_address ORDER BY date_time, transaction_id, keeper_address) AS winner
    FROM clean_rows
    GROUP BY block_height, instruction_type
    HAVING count(DISTINCT clean_rows.keeper_address) > 1
), rivals AS (
    SELECT keeper_address, winner AS top_rival, count(*) AS losses
    FROM entries
    WHERE winner <> keeper_address
    GROUP BY keeper_address, winner
    QUALIFY row_number() OVER (PARTITION BY keeper_address ORDER BY count(*) DESC, winner) = 1
)
SELECT keeper_address, count(*) AS races, count(*) FILTER (winner = keeper_address) AS wins,
       top_rival, coalesce(losses, 0) AS losses_to_rival
FROM entries LEFT JOIN rivals USING (keeper_address)
GROUP BY ALL
