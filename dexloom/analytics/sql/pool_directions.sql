-- Both ways through each pool that holds some of two different tokens.
SELECT *, other_reserve / reserve AS rate FROM (
    SELECT id AS pool, unnest([token0, token1]) AS token, unnest([token1, token0]) AS other,
        unnest([reserve0, reserve1])::DOUBLE AS reserve,
        unnest([reserve1, reserve0])::DOUBLE AS other_reserve
    FROM {{pool_balances}} WHERE token0 <> token1 AND reserve0 > 0 AND reserve1 > 0
)
