SELECT table_name, coalesce(epoch_ms(created_at * 1000)::DATE::VARCHAR, 'unknown') AS event_day,
    count(*) AS row_count, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (
    SELECT 'chain_messages' AS table_name, created_at FROM chain_messages
    UNION ALL SELECT 'exchange_event', created_at FROM exchange_event
    UNION ALL SELECT 'sync_event', created_at FROM sync_event
) GROUP BY ALL
