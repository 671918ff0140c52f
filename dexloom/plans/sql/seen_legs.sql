-- Over `seen`, the swaps of each build: both legs of every swap.
SELECT build, id, created_at, sender, 'sell' AS direction, src_token AS token,
    src_amount AS amount_token, dst_token AS other, dst_amount AS other_amount
FROM seen
UNION ALL
SELECT build, id, created_at, sender, 'buy', dst_token, dst_amount, src_token, src_amount FROM seen
