WITH seen AS {{window_swaps}} SELECT token, direct_volume FROM {{seen_quotes}}
