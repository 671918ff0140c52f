SELECT swap.id, swap.pool, sync.id AS sync_id,
    if(src_token = token0, reserve1::DOUBLE / reserve0::DOUBLE, reserve0::DOUBLE / reserve1::DOUBLE)
        AS spot_rate,
    dst_amount::DOUBLE / src_amount::DOUBLE AS swap_rate, swap_rate / spot_rate AS fill_ratio
FROM {{placed_swaps}} AS swap
JOIN dex_pair ON dex_pair.id = swap.pool
JOIN {{placed_syncs}} AS sync ON sync.pool = swap.pool AND sync.place < swap.place
WHERE src_amount > 0 AND dst_amount > 0 AND reserve0 > 0 AND reserve1 > 0 AND token0 <> token1
    AND (src_token = token0 AND dst_token = token1 OR src_token = token1 AND dst_token = token0)
QUALIFY row_number() OVER (PARTITION BY swap.id ORDER BY sync.place DESC) = 1
