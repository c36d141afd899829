-- uses: clean_rows
SELECT row_number() OVER (ORDER BY total_transactions_confirmed DESC, keeper_address)
           AS keeper_rank,
       *, total_transactions_confirmed * 0.000005::DOUBLE AS total_sol_burn
FROM (
    SELECT keeper_address, count(DISTINCT id) AS total_transactions_confirmed,
           count(DISTINCT id) FILTER (kind = 'CachePerpMarkets') AS cache_perp_markets_txns,
           count(DISTINCT id) FILTER (kind = 'CachePrices') AS cache_prices_txns,
           count(DISTINCT id) FILTER (kind = 'CacheRootBanks') AS cache_root_banks_txns,
           count(DISTINCT id) FILTER (kind = 'UpdateRootBank') AS update_root_bank_txns,
           count(DISTINCT id) FILTER (kind = 'UpdateFunding') AS update_funding_txns,
           count(DISTINCT id) FILTER (kind = 'ConsumeEvents') AS consume_events_txns
    FROM (SELECT *, transaction_id AS id, instruction_type AS kind FROM clean_rows)
    WHERE activity_date <= DATE '2022-06-12'
    GROUP BY keeper_address
)
