WITH best AS (
    FROM {{pool_directions}}
    QUALIFY row_number() OVER (PARTITION BY token, other ORDER BY rate DESC, pool) = 1
)
SELECT a.token AS token_a, b.token AS token_b, c.token AS token_c,
    a.pool AS pool_ab, b.pool AS pool_bc, c.pool AS pool_ca, a.rate * b.rate * c.rate AS gain
FROM best AS a
JOIN best AS b ON b.token = a.other
JOIN best AS c ON c.token = b.other AND c.other = a.token
WHERE a.token < b.token AND a.token < c.token AND gain > 1.01
