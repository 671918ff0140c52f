SELECT id, 'default' AS platform, swap_time, sender AS swap_src_owner, src_token AS swap_src_token,
    src_amount AS swap_src_amount, dst_token AS swap_dst_token, pool_fee,
    dst_amount AS swap_dst_amount, src_is_native, dst_is_native
FROM {{window_swaps}} JOIN {{epoch_to_time}} USING (id) JOIN {{native_flags}} USING (id)
