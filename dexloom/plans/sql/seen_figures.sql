-- Over `seen` and the token table `known`: each traded token's figures and listing verdict.
SELECT build, token, symbol, price_raw * pow(10, coalesce(decimals, 9) - 9) AS price, market_volume,
    market_volume_rank, active_traders_24, CASE
        WHEN market_volume_rank IS NULL THEN 'no_legs'
        WHEN known.id IS NULL THEN 'no_metadata'
        WHEN is_priced IS NOT TRUE THEN 'no_price'
        WHEN market_volume_rank > 100 OR market_volume > 10 THEN 'listed'
        ELSE 'too_small' END AS listing
FROM (
    SELECT build, token, count(DISTINCT sender) AS active_traders_24
    FROM {{seen_legs}} WHERE token IS NOT NULL GROUP BY build, token
)
LEFT JOIN {{seen_ranks}} USING (build, token)
LEFT JOIN {{seen_quotes}} USING (build, token)
LEFT JOIN known ON known.id = token
