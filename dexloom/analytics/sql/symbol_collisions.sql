WITH sides AS {{token_sides}}
SELECT id AS token, folded_symbol, count(*) OVER (PARTITION BY folded_symbol) AS namesakes,
    first(id) OVER (PARTITION BY folded_symbol ORDER BY created_at NULLS LAST, id) AS first_token,
    (SELECT count(DISTINCT sender) FROM sides WHERE sides.token = named.id) AS traders
FROM (SELECT *, lower(trim(symbol, ' ')) AS folded_symbol FROM tokens_info) AS named
WHERE folded_symbol <> '' QUALIFY namesakes > 1
