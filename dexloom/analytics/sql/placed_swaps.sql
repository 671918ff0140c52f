-- The swaps that have a pool and a place in its order.
SELECT swap.*, src AS pool, (swap.created_at, created_lt, id) AS place
FROM exchange_event AS swap JOIN chain_messages USING (id)
WHERE src IS NOT NULL AND created_lt IS NOT NULL AND swap.created_at IS NOT NULL
