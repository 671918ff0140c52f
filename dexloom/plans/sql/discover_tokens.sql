SELECT * EXCLUDE (updated_at) FROM tokens_info
UNION ALL
SELECT * FROM {{enrich_tokens}} WHERE id NOT IN (SELECT id FROM tokens_info)
