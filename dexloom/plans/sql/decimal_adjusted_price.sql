SELECT token, price_raw, price FROM {{token_prices}}
