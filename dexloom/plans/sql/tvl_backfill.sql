WITH builds AS (FROM {{period_builds}} WHERE build > {{BUILD_TIME}} - 86400), held AS (
    SELECT build, pool AS id, token0, token1, reserve0, reserve1
    FROM builds JOIN {{placed_syncs}} ON created_at <= build JOIN dex_pair ON dex_pair.id = pool
    QUALIFY row_number() OVER (PARTITION BY build, pool ORDER BY place DESC) = 1
), known AS (FROM tokens_info), published AS (
    FROM builds JOIN price_history ON epoch_us(build_time) <= build * 1000000
)
FROM {{held_snapshot}}
