SELECT token, id, sender FROM {{window_swaps}}
JOIN {{target_tokens}} ON token IN (src_token, dst_token)
