WITH reports AS (
    SELECT *, lag(sync) OVER (PARTITION BY pool ORDER BY place) AS earlier
    FROM {{placed_syncs}} AS sync
    WHERE reserve0 IS NOT NULL AND reserve1 IS NOT NULL AND lp_supply IS NOT NULL
), swaps AS (
    SELECT *, coalesce(src_amount, 0) - coalesce(beneficiary_fee, 0) AS paid_in,
        coalesce(dst_amount, 0) AS paid_out
    FROM {{placed_swaps}}
)
SELECT r.id, r.pool, count(s.id) AS swaps,
    any_value(reserve0 - earlier.reserve0)
        - sum(if(src_token = token0, paid_in, 0) - if(dst_token = token0, paid_out, 0)) AS drift0,
    any_value(reserve1 - earlier.reserve1)
        - sum(if(src_token = token1, paid_in, 0) - if(dst_token = token1, paid_out, 0)) AS drift1
FROM reports AS r
JOIN dex_pair ON dex_pair.id = r.pool AND token0 <> token1
LEFT JOIN swaps AS s ON s.pool = r.pool AND s.place > earlier.place AND s.place <= r.place
WHERE lp_supply = earlier.lp_supply
GROUP BY r.id, r.pool HAVING drift0 <> 0 OR drift1 <> 0
