WITH newest AS (
    FROM {{placed_syncs}} QUALIFY row_number() OVER (PARTITION BY pool ORDER BY place DESC) = 1
)
SELECT pool AS id, sync_id AS old_sync_id, newest.id AS new_sync_id,
    newest.created_at - stored.created_at AS seconds_behind
FROM dex_pair JOIN newest ON pool = dex_pair.id LEFT JOIN sync_event AS stored ON stored.id = sync_id
WHERE sync_id IS DISTINCT FROM newest.id
