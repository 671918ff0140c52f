SELECT *, coalesce(is_priced AND direct_volume > 100, false) AS is_significant FROM (
    SELECT build, token,
        token IS NOT NULL AND sum(amount_token) FILTER (recency_rank <= 3) > 0 AS is_priced,
        (sum(amount_native) FILTER (recency_rank <= 3))::DOUBLE
            / (sum(amount_token) FILTER (recency_rank <= 3))::DOUBLE AS price_raw,
        (round(sum(amount_native), -9)::HUGEINT // 1000000000)::DECIMAL(38, 0) AS direct_volume
    FROM {{seen_direct_legs}} GROUP BY build, token
)
