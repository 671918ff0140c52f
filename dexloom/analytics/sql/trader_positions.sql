SELECT sender AS trader, token, count(*) AS swaps,
    coalesce(sum(src_amount) FILTER (token = src_token), 0) AS spent,
    coalesce(sum(dst_amount) FILTER (token = dst_token), 0) AS received,
    received - spent AS net_amount, max(created_at) AS last_swap_at
FROM {{token_sides}} WHERE sender IS NOT NULL GROUP BY sender, token
