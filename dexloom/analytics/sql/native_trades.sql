SELECT id, created_at, sender, src_token = {{NATIVE}} AS is_buy,
    if(is_buy, dst_token, src_token) AS token, if(is_buy, dst_amount, src_amount) AS amount,
    if(is_buy, src_amount, dst_amount) AS native
FROM exchange_event
WHERE created_at IS NOT NULL AND src_amount > 0 AND dst_amount > 0
    AND (src_token = {{NATIVE}}) <> (dst_token = {{NATIVE}})
