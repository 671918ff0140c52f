SELECT token, price_raw FROM {{token_prices}}
