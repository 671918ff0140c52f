WITH seen AS {{window_swaps}}
SELECT id, direction, token, amount_token, amount_native FROM {{seen_direct_legs}}
