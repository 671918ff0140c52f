SELECT pool, pool IN (SELECT id FROM dex_pair) AS is_known, count(*) AS syncs,
    min(created_at) AS first_sync_at, max(created_at) AS last_sync_at
FROM {{sync_with_pool}} GROUP BY pool
