WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pool ORDER BY place) AS n FROM {{placed_swaps}}
)
SELECT v.id AS victim_id, v.pool, f.id AS front_id, b.id AS back_id, f.sender AS attacker,
    v.sender AS victim, f.src_token AS token, b.dst_amount - f.src_amount AS profit
FROM numbered AS v
JOIN numbered AS f ON f.pool = v.pool AND f.n = v.n - 1
JOIN numbered AS b ON b.pool = v.pool AND b.n = v.n + 1
WHERE f.sender = b.sender AND v.sender <> f.sender AND f.src_token <> f.dst_token
    AND v.src_token = f.src_token AND v.dst_token = f.dst_token
    AND b.src_token = f.dst_token AND b.dst_token = f.src_token
    AND b.created_at - f.created_at <= 60
