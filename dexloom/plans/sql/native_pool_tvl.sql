SELECT id, token, tvl_native FROM {{current_sides}} WHERE in_native_pool
