WITH events AS (
    SELECT 'exchange_event' AS table_name, id, created_at FROM exchange_event
    UNION ALL SELECT 'sync_event', id, created_at FROM sync_event
), holdings AS (
    SELECT 'exchange_event' AS table_name, id, unnest([src_token, dst_token]) AS token
    FROM exchange_event
    UNION ALL SELECT 'dex_pair', id, unnest([token0, token1]) FROM dex_pair
)
SELECT table_name, id, 'no_message' AS problem FROM events ANTI JOIN chain_messages USING (id)
UNION
SELECT table_name, id, 'not_ext_out' FROM events JOIN chain_messages USING (id)
WHERE msg_type IS DISTINCT FROM 'ExtOut'
UNION
SELECT table_name, id, 'time_differs' FROM events JOIN chain_messages USING (id)
WHERE events.created_at IS DISTINCT FROM chain_messages.created_at
UNION
SELECT table_name, id, 'unknown_token' FROM holdings ANTI JOIN tokens_info ON tokens_info.id = token
UNION
SELECT 'dex_pair', id, 'no_sync' FROM dex_pair ANTI JOIN sync_event ON sync_event.id = sync_id
UNION
SELECT 'dex_pair', dex_pair.id, 'foreign_sync'
FROM dex_pair JOIN chain_messages ON chain_messages.id = sync_id WHERE src <> dex_pair.id
