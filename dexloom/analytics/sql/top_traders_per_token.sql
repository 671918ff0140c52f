SELECT token, trader,
    (row_number() OVER (PARTITION BY token ORDER BY volume DESC, trader))::INT AS trader_rank,
    trades, volume, volume::DOUBLE / (sum(volume) OVER (PARTITION BY token))::DOUBLE AS volume_share
FROM (
    SELECT token, sender AS trader, count(*) AS trades, sum(native) AS volume
    FROM {{native_trades}} WHERE sender IS NOT NULL GROUP BY ALL
) QUALIFY trader_rank <= 10
