WITH held AS (SELECT 0 AS build, * FROM {{pool_balances}}), known AS (FROM tokens_info),
    published AS (SELECT 0 AS build, * FROM price_history)
FROM {{held_sides}}
