SELECT pool.id, epoch_ms(pool.created_at * 1000) AS update_time, reserve0, reserve1,
    a.decimals AS token0_decimals, b.decimals AS token1_decimals,
    a.symbol AS token0_symbol, b.symbol AS token1_symbol, token0, token1
FROM {{pool_balances}} AS pool
JOIN tokens_info AS a ON a.id = token0
JOIN tokens_info AS b ON b.id = token1
