SELECT swap.id, epoch_ms(swap.created_at * 1000) AS swap_time, sender,
    src_token, spent.symbol AS src_token_symbol, src_amount, spent.decimals AS src_decimals,
    dst_token, got.symbol AS dst_token_symbol, dst_amount, got.decimals AS dst_decimals
FROM exchange_event AS swap
JOIN tokens_info AS spent ON spent.id = src_token
JOIN tokens_info AS got ON got.id = dst_token
