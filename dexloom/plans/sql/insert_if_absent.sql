SELECT * FROM {{normalize_messages}} WHERE id NOT IN (SELECT id FROM chain_messages)
