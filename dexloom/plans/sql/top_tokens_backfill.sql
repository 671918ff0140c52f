WITH seen AS {{period_window_swaps}}, known AS (FROM tokens_info) FROM {{seen_rating}}
