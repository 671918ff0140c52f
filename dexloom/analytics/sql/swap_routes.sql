WITH RECURSIVE swaps AS (
    SELECT swap.*, (swap.created_at, created_lt, id) AS place
    FROM exchange_event AS swap JOIN chain_messages USING (id)
    WHERE swap.created_at IS NOT NULL AND created_lt IS NOT NULL
), linked AS (
    SELECT s.id, last(p.id ORDER BY p.place) AS parent_id
    FROM swaps AS s LEFT JOIN swaps AS p
        ON p.recipient = s.sender AND p.dst_token = s.src_token AND p.dst_amount = s.src_amount
        AND p.dst_amount > 0 AND p.place < s.place AND s.created_at - p.created_at <= 10
    GROUP BY s.id
), routes AS (
    SELECT id, parent_id, id AS route_id, 1 AS hop FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.*, route_id, hop + 1 FROM linked JOIN routes ON routes.id = linked.parent_id
)
FROM routes
