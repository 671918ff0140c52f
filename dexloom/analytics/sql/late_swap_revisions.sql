WITH seen AS (
    SELECT *, epoch_us(inserted_at) > build * 1000000 AS is_missed FROM {{period_window_swaps}}
)
SELECT epoch_ms(build * 1000) AS build_time, count(id) AS window_swaps,
    count(id) FILTER (is_missed) AS missed_swaps,
    coalesce(list_unique(flatten(list([src_token, dst_token]) FILTER (is_missed))), 0)::BIGINT
        AS affected_tokens
FROM {{period_builds}} LEFT JOIN seen USING (build) GROUP BY build
