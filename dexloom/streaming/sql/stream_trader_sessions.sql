WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY sender ORDER BY created_at, id) AS gap
    FROM exchange_event WHERE sender IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 1800) OVER (PARTITION BY sender ORDER BY created_at, id) AS n
    FROM gaps
)
SELECT sender AS trader, min(created_at) AS first_swap_at, max(created_at) AS last_swap_at,
    count(*) AS swaps, list_unique(flatten(list([src_token, dst_token])))::BIGINT AS tokens
FROM numbered GROUP BY sender, n
