WITH seen AS {{window_swaps}}
SELECT id, direction, token, recency_rank FROM {{seen_direct_legs}}
