-- The known payload prefixes, and whether each is keeper work.
SELECT * FROM (VALUES
    ('HRDyP', 'ConsumeEvents', true),
    ('BNuyR', 'CachePrices', true),
    ('CruFm', 'CacheRootBanks', true),
    ('QioWX', 'CachePerpMarkets', true),
    ('SCnns', 'UpdateFunding', true),
    ('Y8jvF', 'UpdateRootBank', true),
    ('5QCjN', 'CancelAllPerpOrders', false),
    ('BcYfW', 'PlacePerpOrder', false)
) AS known(prefix, instruction_type, is_keeper_type)
