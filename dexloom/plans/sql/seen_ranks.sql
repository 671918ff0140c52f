SELECT *, rank() OVER (PARTITION BY build ORDER BY market_volume DESC NULLS FIRST)
    AS market_volume_rank
FROM (
    SELECT build, token,
        (round(sum(amount_native), -9)::HUGEINT // 1000000000)::DECIMAL(38, 0) AS market_volume
    FROM (FROM {{seen_direct_legs}} UNION ALL BY NAME FROM {{seen_indirect_legs}})
    GROUP BY build, token
)
