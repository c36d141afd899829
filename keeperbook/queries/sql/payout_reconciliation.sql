-- uses: merged_seconds, pools
WITH shares AS (
    SELECT *, if(pool > 0 AND new_total > 0, round(pool * 1000000), 0)::HUGEINT AS units,
           units * new_seconds // greatest(new_total, 1) AS whole,
           units * new_seconds % greatest(new_total, 1) AS remainder
    FROM merged_seconds JOIN pools USING (reward_date, instruction_type)
), split AS (
    SELECT keeper_address, whole + (
               row_number() OVER (own ORDER BY remainder DESC, keeper_address)
               <= units - sum(whole) OVER own
           )::BIGINT AS earned
    FROM shares
    WINDOW own AS (PARTITION BY reward_date, instruction_type)
), counted AS (
    SELECT DISTINCT transfer_id, keeper_address, units
    FROM token_transfers
    WHERE success AND keeper_address IS NOT NULL AND units IS NOT NULL
      AND (reward_date IS NULL OR reward_date <= DATE '2022-06-12')
)
SELECT keeper_address, coalesce(due, 0)::BIGINT AS due_units,
       coalesce(paid, 0)::BIGINT AS paid_units, coalesce(sent, 0) AS transfers,
       due_units - paid_units AS balance_units,
       CASE WHEN due IS NULL THEN 'no_rewards' WHEN balance_units > 0 THEN 'owed'
            WHEN balance_units < 0 THEN 'overpaid' ELSE 'settled' END AS status
FROM (SELECT keeper_address, sum(earned) AS due FROM split GROUP BY 1)
FULL JOIN (SELECT keeper_address, sum(units) AS paid, count(*) AS sent FROM counted GROUP BY 1)
USING (keeper_address)
