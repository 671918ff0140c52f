WITH held AS (
    SELECT {{FEED_BUILD_TIME}} AS build, pair.id, token0, token1, reserve0, reserve1
    FROM {{upsert_pairs}} AS pair JOIN {{ingest_syncs}} AS sync ON sync.id = sync_id
), known AS {{discover_tokens}}, published AS (
    SELECT {{FEED_BUILD_TIME}} AS build, build_time, address, price FROM price_history
    WHERE epoch_us(build_time) <> {{FEED_BUILD_TIME}}000000
    UNION ALL
    SELECT {{FEED_BUILD_TIME}}, to_timestamp({{FEED_BUILD_TIME}}), address,
        price::VARCHAR::DECIMAL(38, 20)
    FROM {{feed_to_top_tokens}}
)
FROM {{held_snapshot}}
