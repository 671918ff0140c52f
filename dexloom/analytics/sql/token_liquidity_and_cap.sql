SELECT t.id AS token, symbol, coalesce(pools, 0) AS pools, coalesce(unvalued, 0) AS unvalued_pools,
    locked AS tvl_native, if(t.id = {{NATIVE}}, 1, newest) AS price,
    total_supply::DOUBLE / pow(10, decimals) * price AS market_cap
FROM tokens_info AS t
LEFT JOIN (
    SELECT token, count(*) AS pools, count(*) - count(tvl_native) AS unvalued,
        sum(tvl_native) AS locked
    FROM {{tvl_current}} GROUP BY token
) ON token = t.id
LEFT JOIN (SELECT address, max(price)::DOUBLE AS newest FROM {{latest_prices}} GROUP BY address)
    ON address = t.id
