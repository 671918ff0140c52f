SELECT id, src_token IS NOT DISTINCT FROM {{NATIVE}} AS src_is_native,
    dst_token IS NOT DISTINCT FROM {{NATIVE}} AS dst_is_native
FROM exchange_event
