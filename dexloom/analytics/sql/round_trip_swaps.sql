WITH swaps AS (FROM exchange_event WHERE src_token <> dst_token AND src_amount > 0 AND dst_amount > 0)
SELECT a.id, b.id AS return_id, a.sender AS trader, a.dst_token AS token,
    b.created_at - a.created_at AS held_seconds, b.dst_amount - a.src_amount AS net_amount
FROM swaps AS a
JOIN swaps AS b ON b.sender = a.sender AND b.src_token = a.dst_token AND b.dst_token = a.src_token
WHERE held_seconds BETWEEN 1 AND 3600
    AND abs(b.src_amount - a.dst_amount)::HUGEINT <= a.dst_amount::HUGEINT // 100
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.created_at, b.id) = 1
