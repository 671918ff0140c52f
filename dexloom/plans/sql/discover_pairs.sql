SELECT * FROM {{upsert_pairs}} WHERE id NOT IN (SELECT id FROM dex_pair)
