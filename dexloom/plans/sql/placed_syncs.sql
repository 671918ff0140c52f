-- The syncs that have a pool and a place in its order.
SELECT sync.*, src AS pool, (sync.created_at, created_lt, id) AS place
FROM sync_event AS sync JOIN chain_messages USING (id)
WHERE src IS NOT NULL AND created_lt IS NOT NULL AND sync.created_at IS NOT NULL
