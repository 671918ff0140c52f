SELECT pool, id AS sync_id, created_at, reserve0, reserve1, lp_supply,
    count(*) OVER (PARTITION BY pool) AS syncs
FROM {{placed_syncs}} QUALIFY row_number() OVER (PARTITION BY pool ORDER BY place DESC) = 1
