WITH seen AS (
    SELECT {{FEED_BUILD_TIME}}::BIGINT AS build, * FROM {{ingest_swaps}}
    WHERE created_at > build - 86400 AND created_at <= build
), known AS {{discover_tokens}}
FROM {{seen_rating}}
