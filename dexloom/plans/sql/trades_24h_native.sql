WITH seen AS {{window_swaps}}
SELECT id, direction, 'default' AS platform, epoch_ms(created_at * 1000) AS swap_time,
    sender AS swap_owner, token, amount_token, amount_native::DOUBLE AS amount_native
FROM (FROM {{seen_direct_legs}} UNION ALL BY NAME FROM {{seen_indirect_legs}})
