SELECT id, src AS pool, sync.created_at FROM sync_event AS sync JOIN chain_messages USING (id)
WHERE src IS NOT NULL
