SELECT * EXCLUDE (inserted_at) FROM sync_event
UNION ALL
SELECT * FROM {{sync_events}} WHERE id NOT IN (SELECT id FROM sync_event)
