SELECT *, other_amount AS amount_native,
    rank() OVER (PARTITION BY build, token, direction ORDER BY created_at DESC) AS recency_rank
FROM {{seen_legs}} WHERE other = {{NATIVE}}
