WITH held AS (SELECT {{BUILD_TIME}} AS build, * FROM {{pool_balances}}), known AS (FROM tokens_info),
    published AS (SELECT {{BUILD_TIME}} AS build, * FROM price_history)
FROM {{held_snapshot}}
