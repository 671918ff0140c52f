SELECT token AS token_a, other AS token_b, count(*) AS pools,
    first(pool ORDER BY rate, pool) AS low_pool, first(pool ORDER BY rate DESC, pool) AS high_pool,
    min(rate) AS low_rate, max(rate) AS high_rate, high_rate / low_rate AS spread_ratio
FROM {{pool_directions}} WHERE token < other GROUP BY token, other HAVING pools >= 2
