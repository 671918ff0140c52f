SELECT pair.id, token0, token1, created_at, reserve0, reserve1
FROM dex_pair AS pair JOIN sync_event AS sync ON sync.id = sync_id
