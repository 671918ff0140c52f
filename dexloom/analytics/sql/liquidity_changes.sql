SELECT id, pool, created_at,
    if(lp_supply > lag(lp_supply) OVER reports, 'deposit', 'withdrawal') AS change_kind,
    lp_supply - lag(lp_supply) OVER reports AS lp_change,
    reserve0 - lag(reserve0) OVER reports AS reserve0_change,
    reserve1 - lag(reserve1) OVER reports AS reserve1_change
FROM {{placed_syncs}} WHERE lp_supply IS NOT NULL
WINDOW reports AS (PARTITION BY pool ORDER BY place) QUALIFY lp_change <> 0
