WITH held AS (SELECT {{BUILD_TIME}} AS build, * FROM {{pool_balances}}), known AS (FROM tokens_info),
published AS (
    SELECT {{BUILD_TIME}} AS build, build_time, address, price FROM price_history
    WHERE epoch_us(build_time) <> {{BUILD_TIME}}000000
    UNION ALL
    SELECT {{BUILD_TIME}}, to_timestamp({{BUILD_TIME}}), address, price::VARCHAR::DECIMAL(38, 20)
    FROM {{top_tokens_mart}}
)
SELECT *, (SELECT make_timestamp(max(epoch_us(build_time))) FROM published WHERE address = token)
    AS price_time
FROM {{held_snapshot}}
