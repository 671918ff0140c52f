SELECT token, date_trunc('hour', epoch_ms(created_at * 1000)) AS hour_start,
    first(price ORDER BY created_at, id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY created_at, id) AS close_price,
    sum(native)::DOUBLE / sum(amount)::DOUBLE * max(scale) AS mean_price,
    sum(native)::DOUBLE / 1e9 AS volume_native, count(*) AS trades
FROM (
    SELECT trade.*, pow(10, coalesce(decimals, 9) - 9) AS scale,
        native::DOUBLE / amount::DOUBLE * scale AS price
    FROM {{native_trades}} AS trade JOIN tokens_info ON tokens_info.id = token
) GROUP BY ALL
