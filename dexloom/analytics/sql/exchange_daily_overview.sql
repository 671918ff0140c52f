WITH builds AS (
    SELECT (floor(created_at / 86400)::BIGINT + 1) * 86400 AS build, count(*) AS swaps,
        count(DISTINCT sender) AS traders, coalesce(sum(value_native), 0) AS volume_native,
        count(*) - count(value_native) AS unvalued_swaps
    FROM exchange_event JOIN {{swaps_valued_as_of}} USING (id)
    WHERE created_at IS NOT NULL GROUP BY build
), held AS (
    SELECT build, pool AS id, token0, token1, reserve0, reserve1
    FROM builds JOIN {{placed_syncs}} ON created_at <= build JOIN dex_pair ON dex_pair.id = pool
    QUALIFY row_number() OVER (PARTITION BY build, pool ORDER BY place DESC) = 1
), known AS (FROM tokens_info), published AS (
    FROM builds JOIN price_history ON epoch_us(build_time) <= build * 1000000
)
SELECT epoch_ms((build - 86400) * 1000)::DATE AS event_day, swaps, traders, volume_native,
    unvalued_swaps, count(DISTINCT pool) AS pools,
    count(DISTINCT pool) FILTER (reserve IS NULL) AS unvalued_pools,
    coalesce(sum(reserve), 0) AS tvl_native
FROM builds LEFT JOIN {{held_snapshot}} ON epoch(build_time) = build GROUP BY ALL
