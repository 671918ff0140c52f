WITH seen AS {{window_swaps}}, known AS (FROM tokens_info)
SELECT token, symbol, price, market_volume, market_volume_rank FROM {{seen_figures}}
WHERE listing IN ('listed', 'too_small')
