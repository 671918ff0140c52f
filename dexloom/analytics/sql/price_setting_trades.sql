WITH seen AS {{window_swaps}}
SELECT id, direction, token, epoch_ms(created_at * 1000) AS swap_time, amount_token, amount_native,
    recency_rank::INT AS recency_rank
FROM {{seen_direct_legs}} WHERE token IS NOT NULL AND recency_rank <= 3
