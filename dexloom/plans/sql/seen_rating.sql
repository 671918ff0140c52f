SELECT epoch_ms(build * 1000) AS build_time, token AS address, symbol, price, market_volume,
    market_volume_rank, active_traders_24
FROM {{seen_figures}} WHERE listing = 'listed'
