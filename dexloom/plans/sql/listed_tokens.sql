SELECT address AS token, symbol, price, market_volume, market_volume_rank FROM {{top_tokens_mart}}
