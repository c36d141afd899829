-- uses: lockstep_wallet_pairs, total_rewards_as_of
WITH RECURSIVE links AS (
    SELECT unnest([keeper_a, keeper_b]) AS one, unnest([keeper_b, keeper_a]) AS other
    FROM lockstep_wallet_pairs
), reachable(keeper_address, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT keeper_address, other FROM reachable JOIN links ON one = reached
)
SELECT keeper_address, fleet_id, count(*) OVER (PARTITION BY fleet_id) AS fleet_size,
       sum(coalesce(total_keeper_reward, 0)) OVER (PARTITION BY fleet_id) AS fleet_reward
FROM (SELECT keeper_address, min(reached) AS fleet_id FROM reachable GROUP BY ALL)
LEFT JOIN total_rewards_as_of USING (keeper_address)
