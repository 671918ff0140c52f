SELECT token, count(*) AS swaps, count(DISTINCT sender) AS traders, min(created_at) AS first_seen,
    max(created_at) AS last_seen
FROM {{token_sides}} WHERE token NOT IN (SELECT id FROM tokens_info) GROUP BY token
