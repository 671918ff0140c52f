SELECT id, src_amount::DOUBLE / pow(10, src_decimals) AS src_tokens,
    dst_amount::DOUBLE / pow(10, dst_decimals) AS dst_tokens
FROM {{dex_swaps}}
