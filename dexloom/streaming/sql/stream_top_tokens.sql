WITH seen AS (
    FROM {{period_window_swaps}} WHERE inserted_at IS NULL OR epoch_us(inserted_at) <= build * 1000000
), known AS (FROM tokens_info)
FROM {{seen_rating}}
