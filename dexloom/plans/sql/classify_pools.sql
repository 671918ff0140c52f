SELECT id, token0 = {{NATIVE}} AS native0, token1 = {{NATIVE}} AS native1 FROM {{dex_reserves}}
