SELECT id, created_at, (t ->> '$.reserves[0]')::DECIMAL(38, 0) AS reserve0,
    (t ->> '$.reserves[1]')::DECIMAL(38, 0) AS reserve1,
    (t ->> '$.lp_supply')::DECIMAL(38, 0) AS lp_supply
FROM {{accepted_events}} WHERE name = 'Sync'
