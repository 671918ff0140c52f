SELECT pool, count(id) AS swaps,
    coalesce(sum(pool_fee::DOUBLE * CASE src_token WHEN token THEN 1 WHEN other THEN 1 / rate END), 0)
        / 1e9 AS fees_native,
    2 * reserve / 1e9 AS tvl_native, 365 * fees_native / tvl_native AS yearly_yield
FROM {{pool_directions}}
LEFT JOIN (SELECT swap.*, src FROM {{window_swaps}} AS swap JOIN chain_messages USING (id))
    ON src = pool
WHERE token = {{NATIVE}} GROUP BY pool, reserve
