SELECT in_native_pool, id, token, max(tvl_native) AS tvl_native FROM {{current_sides}} GROUP BY ALL
