SELECT id, epoch_ms(created_at * 1000) AS swap_time,
    coalesce(swap_time::DATE::VARCHAR, 'unknown') AS event_day
FROM exchange_event
