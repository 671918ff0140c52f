SELECT id, pool, pool IN (SELECT id FROM dex_pair) AS is_known FROM {{sync_with_pool}}
