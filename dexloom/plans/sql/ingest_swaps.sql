SELECT * EXCLUDE (inserted_at) FROM exchange_event
UNION ALL
SELECT * FROM {{exchange_events}} WHERE id NOT IN (SELECT id FROM exchange_event)
