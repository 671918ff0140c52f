SELECT id, token, tvl_native FROM {{pool_token_max}}
