WITH seen AS {{window_swaps}}, known AS (FROM tokens_info) FROM {{seen_rating}}
