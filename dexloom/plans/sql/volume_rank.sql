WITH seen AS {{window_swaps}} SELECT token, market_volume, market_volume_rank FROM {{seen_ranks}}
